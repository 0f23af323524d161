SELECT restaurant_id, coalesce(reject_reason, 'no_sales') AS cause, count(*) AS orders_count,
    sum(coalesce(cost, 0)::DECIMAL(14, 2))::DECIMAL(24, 2) AS billed_sum
FROM screened_orders JOIN latest_orders ON _id = order_key
WHERE order_status = 'CLOSED' AND order_key NOT IN (SELECT order_key FROM sales_fact)
GROUP BY ALL
