SELECT restaurant_id, settlement_date,
    coalesce(frozen.orders_count, 0) AS stored_orders,
    coalesce(rebuilt.orders_count, 0) AS rebuilt_orders,
    coalesce(frozen.restaurant_reward_sum, 0) AS stored_reward,
    coalesce(rebuilt.restaurant_reward_sum, 0) AS rebuilt_reward,
    (rebuilt_reward - stored_reward)::DECIMAL(14, 2) AS adjustment
FROM refreshed_settlement AS frozen
FULL JOIN daily_settlement AS rebuilt USING (restaurant_id, settlement_date)
WHERE stored_orders != rebuilt_orders OR adjustment != 0
