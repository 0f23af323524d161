SELECT rule, key_value, count(*) AS row_count
FROM (
    SELECT 'unique_product' AS rule, product_id AS key_value FROM menu_entries
    UNION ALL
    SELECT 'unique_delivery', delivery_id FROM delivery_records
    UNION ALL
    SELECT 'unique_order_delivery', order_key FROM delivery_table
    UNION ALL
    SELECT 'known_courier', courier_id
    FROM delivery_table ANTI JOIN courier_dimension USING (courier_id)
)
WHERE key_value IS NOT NULL
GROUP BY rule, key_value
HAVING count(*) > 1 OR rule = 'known_courier'
