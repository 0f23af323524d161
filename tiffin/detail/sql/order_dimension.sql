SELECT order_key, order_status, order_ts, restaurant_id, user_id, courier_id
FROM screened_orders
WHERE reject_reason IS NULL
