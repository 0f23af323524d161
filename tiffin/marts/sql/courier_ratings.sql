SELECT courier_id, courier_name, count(delivery_id) AS deliveries,
    count(DISTINCT order_key) AS orders_count, coalesce(avg(courier_rate), 0) AS rate_avg,
    coalesce(sum(order_sum), 0)::DECIMAL(24, 2) AS order_sum,
    coalesce(sum(courier_tips_sum), 0)::DECIMAL(24, 2) AS tips_sum
FROM courier_dimension LEFT JOIN delivery_table USING (courier_id)
GROUP BY ALL
