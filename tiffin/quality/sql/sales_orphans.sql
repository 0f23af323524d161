SELECT * FROM (
    SELECT event_id, position, order_key, product_id, total_sum,
        CASE
            WHEN product_id NOT IN (SELECT product_id FROM product_dimension) THEN 'unknown_product'
            WHEN order_key NOT IN (SELECT order_key FROM order_dimension) THEN 'unknown_order'
        END AS reason
    FROM all_payment_items
)
WHERE reason IS NOT NULL
