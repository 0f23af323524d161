SELECT order_key, product_id, order_ts::DATE AS settlement_date, sale.restaurant_id,
    restaurant_name, user_id, user_login, courier_id, courier_name, product_name, "count",
    total_sum, bonus_payment, bonus_grant
FROM sales_with_orders AS sale
JOIN restaurant_dimension USING (restaurant_id)
JOIN user_dimension USING (user_id)
JOIN courier_dimension USING (courier_id)
JOIN product_dimension USING (product_id)
WHERE order_status = 'CLOSED'
