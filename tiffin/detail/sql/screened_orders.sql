SELECT order_key, order_status, order_ts, restaurant_id, user_id, courier_id,
    CASE
        WHEN coalesce(order_status, '') NOT IN ('CLOSED', 'CANCELLED') THEN 'no_status'
        WHEN restaurant_id NOT IN (SELECT restaurant_id FROM restaurant_dimension)
            THEN 'no_restaurant'
        WHEN order_ts IS NULL THEN 'no_timestamp'
        WHEN user_id NOT IN (SELECT user_id FROM user_dimension) THEN 'no_user'
        WHEN courier_id IS NULL OR courier_id NOT IN (SELECT courier_id FROM courier_dimension)
            THEN 'no_courier'
    END AS reject_reason,
    final_status, "date"
FROM order_fields LEFT JOIN order_deliveries USING (order_key)
