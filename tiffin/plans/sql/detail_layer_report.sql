SELECT 'dm_users' AS table_name, (SELECT count(*) FROM latest_users) AS upserts,
    count(*) AS rows_stored
FROM user_dimension
UNION ALL
SELECT 'dm_restaurants', (SELECT count(*) FROM latest_restaurants), count(*)
FROM restaurant_dimension
UNION ALL
SELECT 'dm_timestamps',
    (SELECT count(order_ts) FROM order_fields WHERE order_status IN ('CLOSED', 'CANCELLED')),
    count(*)
FROM time_dimension
UNION ALL
SELECT 'dm_products', (SELECT count(*) FROM menu_entries WHERE restaurant_id != ''), count(*)
FROM product_dimension
UNION ALL
SELECT 'dm_orders', count(*), count(*) FROM order_dimension
UNION ALL
SELECT 'fct_product_sales',
    (SELECT count(*) FROM all_payment_items SEMI JOIN sales_fact USING (order_key, product_id)),
    count(*)
FROM sales_fact
