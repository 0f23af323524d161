SELECT * EXCLUDE (order_ts) FROM delivery_table
WHERE order_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY delivery_id DESC) = 1
