WITH delivery_pages AS (SELECT * FROM delivery_pages WHERE fetched_at <= '2024-03-02')
SELECT delivery_id, restaurant_id, order_key, order_ts, courier_id, rate
FROM ${delivery_fields}
WHERE order_ts BETWEEN '2024-02-24' AND '2024-03-02'
