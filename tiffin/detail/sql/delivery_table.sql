SELECT delivery_id, order_key, order_ts, coalesce(courier_id, '') AS courier_id,
    bill::DECIMAL(14, 2) AS order_sum, tip::DECIMAL(14, 2) AS courier_tips_sum, rate AS courier_rate
FROM delivery_fields
WHERE bill IS NOT NULL AND tip IS NOT NULL AND rate IS NOT NULL
