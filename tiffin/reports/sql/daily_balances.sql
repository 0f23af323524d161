SELECT *,
    sum(granted - spent) OVER (PARTITION BY account_id ORDER BY balance_date)::DECIMAL(24, 2)
        AS balance
FROM (
    SELECT account_id, event_ts::DATE AS balance_date, sum(bonus_grant)::DECIMAL(24, 2) AS granted,
        sum(bonus_payment)::DECIMAL(24, 2) AS spent
    FROM current_items
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
