SELECT order_key, product_id, quantity AS count, price, total_sum, bonus_payment, bonus_grant
FROM current_items
WHERE product_id IN (SELECT product_id FROM product_dimension)
    AND order_key IN (SELECT order_key FROM order_dimension)
