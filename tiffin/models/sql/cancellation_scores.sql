-- Which orders are scored, and their outcomes. The probabilities are not fixed.
SELECT order_key, order_status = 'CANCELLED' AS cancelled
FROM order_fields
WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts >= '2024-03-01'
