SELECT *, year(order_ts)::INTEGER AS settlement_year, month(order_ts)::INTEGER AS settlement_month
FROM sales_fact JOIN order_dimension USING (order_key)
