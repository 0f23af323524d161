-- Each close covers all months of the one before, so what was paid is what was due last time.
WITH ledgers (close_number) AS (
    (WITH run_time AS (SELECT TIMESTAMP '2024-01-02') SELECT 1, * FROM ${ledger_known_before})
    UNION ALL
    (WITH run_time AS (SELECT TIMESTAMP '2024-02-02') SELECT 2, * FROM ${ledger_known_before})
    UNION ALL
    (WITH run_time AS (SELECT TIMESTAMP '2024-03-02') SELECT 3, * FROM ${ledger_known_before})
    UNION ALL
    SELECT 4, * FROM per_order_ledger
), due AS (
    SELECT close_number, courier_id, settlement_year, settlement_month,
        coalesce(courier_reward_sum, 0) AS reward_due
    FROM (
        SELECT DISTINCT unnest([1, 2, 3, 4]) AS close_number, courier_id, settlement_year,
            settlement_month
        FROM ledgers
    )
    LEFT JOIN ledgers USING (close_number, courier_id, settlement_year, settlement_month)
)
SELECT *, (reward_due - paid_before)::DECIMAL(14, 2) AS transfer
FROM (
    SELECT *, lag(reward_due, 1, 0) OVER (
        PARTITION BY courier_id, settlement_year, settlement_month ORDER BY close_number
    ) AS paid_before
    FROM due
)
WHERE reward_due != paid_before
