WITH run_time AS (SELECT TIMESTAMP '2024-03-02'),
paid AS (
    SELECT order_key, restaurant_id, order_ts::DATE AS settlement_date,
        sum(0.75 * total_sum - bonus_payment)::DECIMAL(14, 2) AS reward_paid
    FROM ${sales_known_before}
    WHERE order_status = 'CLOSED' AND order_ts >= '1970-01-01'
    GROUP BY ALL
)
SELECT * FROM paid
WHERE settlement_date < (SELECT max(settlement_date) FROM paid)
    AND order_key IN (SELECT _id FROM latest_orders WHERE upper(final_status) = 'CANCELLED')
