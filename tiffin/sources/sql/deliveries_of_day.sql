SELECT delivery_id, restaurant_id, order_key, order_ts, courier_id
FROM delivery_fields
WHERE order_ts::DATE = '2024-03-15'
    AND restaurant_id IN (SELECT restaurant_id FROM staged_feed_restaurants)
