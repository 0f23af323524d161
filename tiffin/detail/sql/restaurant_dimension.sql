SELECT _id AS restaurant_id, coalesce(name, '') AS restaurant_name,
    date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM latest_restaurants
