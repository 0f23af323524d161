SELECT record_key AS delivery_id, restaurant_id, record AS delivery_data, fetched_at AS update_ts
FROM last_fetched_records
WHERE feed = 'delivery_pages'
