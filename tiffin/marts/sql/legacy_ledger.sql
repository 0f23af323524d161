-- Brute force: really pairs each sale with every delivery of its courier.
WITH paired AS (
    SELECT courier_id, settlement_year, settlement_month,
        count(DISTINCT sale.order_key) AS orders_count, sum(total_sum) AS takings,
        avg(courier_rate) AS rate_avg, sum(order_sum) AS bills, sum(courier_tips_sum) AS tips
    FROM sales_with_orders AS sale JOIN delivery_table USING (courier_id)
    GROUP BY ALL
)
SELECT courier_id, courier_name, settlement_year, settlement_month, orders_count,
    takings::DECIMAL(24, 2) AS orders_total_sum, rate_avg,
    (0.25 * takings)::DECIMAL(24, 2) AS order_processing_fee,
    greatest(share * bills, minimum)::DECIMAL(24, 2) AS courier_order_sum,
    tips::DECIMAL(24, 2) AS courier_tips_sum,
    (greatest(share * bills, minimum) + 0.95 * tips)::DECIMAL(24, 2) AS courier_reward_sum
FROM paired JOIN courier_dimension USING (courier_id) ASOF JOIN pay_tiers ON rate_avg >= from_rating
