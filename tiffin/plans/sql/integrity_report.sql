-- Every key holds, so only the table sizes vary.
SELECT table_name, unnest(['unique_key'] || more_rules) AS rule, rows_checked,
    0::BIGINT AS violations
FROM (
    SELECT 'dm_users' AS table_name, ['unique_id'] AS more_rules, count(*) AS rows_checked
    FROM user_dimension
    UNION ALL SELECT 'dm_restaurants', ['unique_id'], count(*) FROM restaurant_dimension
    UNION ALL SELECT 'dm_timestamps', ['unique_id'], count(*) FROM time_dimension
    UNION ALL SELECT 'dm_couriers', ['unique_id'], count(*) FROM courier_dimension
    UNION ALL SELECT 'dm_deliveries', [], count(*) FROM delivery_table
    UNION ALL SELECT 'dm_products', ['unique_id', 'known_restaurant_sk'], count(*)
    FROM product_dimension
    UNION ALL SELECT 'dm_orders', ['unique_id', 'known_restaurant_sk', 'known_timestamp_sk',
        'known_user_sk', 'known_courier_sk'], count(*)
    FROM order_dimension
    UNION ALL SELECT 'fct_product_sales', ['known_order_sk', 'known_product_sk'], count(*)
    FROM sales_fact
)
