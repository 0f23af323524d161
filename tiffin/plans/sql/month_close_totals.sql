SELECT settlement_year, settlement_month, count(*) AS couriers,
    sum(orders_count)::BIGINT AS orders_count,
    sum(courier_order_sum)::DECIMAL(24, 2) AS courier_order_sum,
    sum(courier_tips_sum)::DECIMAL(24, 2) AS courier_tips_sum,
    sum(courier_reward_sum)::DECIMAL(24, 2) AS courier_reward_sum
FROM per_order_ledger
GROUP BY ALL
