SELECT courier_id, courier_name, settlement_year, settlement_month, count(*) AS orders_count,
    sum(takings)::DECIMAL(14, 2) AS orders_total_sum, rate_avg,
    sum(0.25 * takings)::DECIMAL(14, 2) AS order_processing_fee,
    sum(order_pay)::DECIMAL(14, 2) AS courier_order_sum,
    sum(courier_tips_sum)::DECIMAL(14, 2) AS courier_tips_sum,
    sum(order_pay + tip_pay)::DECIMAL(14, 2) AS courier_reward_sum
FROM paid_orders JOIN courier_dimension USING (courier_id)
GROUP BY ALL
