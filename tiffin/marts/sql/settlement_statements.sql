SELECT
    CASE WHEN restaurant_id IS NULL THEN if(settlement_month IS NULL, 'total', 'month')
         ELSE if(settlement_month IS NULL, 'restaurant', 'restaurant_month') END AS level,
    restaurant_id, settlement_month, sum(orders_count)::BIGINT AS orders_count,
    sum(orders_total_sum)::DECIMAL(24, 2) AS orders_total_sum,
    sum(order_processing_fee)::DECIMAL(24, 2) AS order_processing_fee,
    sum(restaurant_reward_sum)::DECIMAL(24, 2) AS restaurant_reward_sum
FROM (
    SELECT *, date_trunc('month', settlement_date)::DATE AS settlement_month FROM daily_settlement
)
GROUP BY CUBE (restaurant_id, settlement_month)
HAVING count(*) > 0
