SELECT sold.restaurant_id, sales_month,
    row_number() OVER (
        PARTITION BY sold.restaurant_id, sales_month ORDER BY revenue DESC, product_id
    )::INTEGER AS place,
    product_id, product_name, units, revenue
FROM (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS sales_month, product_id,
        sum("count")::BIGINT AS units, sum(total_sum)::DECIMAL(24, 2) AS revenue
    FROM sales_with_orders
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
) AS sold
JOIN product_dimension USING (product_id)
QUALIFY place <= 5
