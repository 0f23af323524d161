SELECT record_key AS restaurant_id, record AS restaurant_data, fetched_at AS update_ts
FROM last_fetched_records
WHERE feed = 'restaurant_pages'
