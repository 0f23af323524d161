SELECT order_key, cost::DECIMAL(24, 2) AS order_cost, paid_sum,
    order_sum::DECIMAL(24, 2) AS delivery_sum,
    CASE
        WHEN _id IS NULL THEN 'no_order'
        WHEN coalesce(order_status, '') != 'CLOSED' THEN 'not_closed'
        WHEN paid_sum IS NULL THEN 'no_payment'
        WHEN delivery_sum IS NULL THEN 'no_delivery'
        WHEN order_cost = paid_sum AND order_cost = delivery_sum THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM order_fields
FULL JOIN (
    SELECT order_key, sum(total_sum)::DECIMAL(24, 2) AS paid_sum FROM current_items GROUP BY ALL
) USING (order_key)
FULL JOIN order_deliveries USING (order_key)
WHERE order_key != ''
