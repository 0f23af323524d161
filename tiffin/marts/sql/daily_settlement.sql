SELECT restaurant_id, restaurant_name, order_ts::DATE AS settlement_date,
    count(DISTINCT order_key) AS orders_count,
    sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
    sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
    sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
    (0.25 * sum(total_sum))::DECIMAL(14, 2) AS order_processing_fee,
    sum(0.75 * total_sum - bonus_payment)::DECIMAL(14, 2) AS restaurant_reward_sum
FROM sales_with_orders JOIN restaurant_dimension USING (restaurant_id)
WHERE order_status = 'CLOSED' AND order_ts >= '1970-01-01'
GROUP BY ALL
