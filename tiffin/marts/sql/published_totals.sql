SELECT 'dm_settlement_report' AS table_name, count(*) AS rows_published,
    coalesce(sum(orders_count), 0)::BIGINT AS orders_count,
    coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(24, 2) AS reward_sum
FROM daily_settlement
UNION ALL
SELECT 'dm_courier_ledger', count(*), coalesce(sum(orders_count), 0)::BIGINT,
    coalesce(sum(courier_reward_sum), 0)::DECIMAL(24, 2)
FROM per_order_ledger
