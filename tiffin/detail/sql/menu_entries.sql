SELECT _id AS restaurant_id, update_ts, place, coalesce(item._id, '') AS product_id,
    coalesce(item.name, '') AS product_name, coalesce(item.price, 0) AS price
FROM (SELECT *, unnest(menu) AS item, unnest(range(len(menu))) AS place FROM latest_restaurants)
