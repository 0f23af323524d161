SELECT restaurant_id, restaurant_name AS order_name, feed_name,
    CASE
        WHEN feed_name IS NULL THEN 'orders_only'
        WHEN order_name IS NULL THEN 'feed_only'
        WHEN order_name = feed_name THEN 'same'
        WHEN lower(trim(order_name, ' ')) = lower(trim(feed_name, ' ')) THEN 'spelling'
        ELSE 'different'
    END AS verdict
FROM restaurant_dimension
FULL JOIN (
    SELECT restaurant_id,
        if(json_type(restaurant_data, 'name') = 'VARCHAR', restaurant_data ->> 'name', '')
            AS feed_name
    FROM staged_feed_restaurants
) USING (restaurant_id)
