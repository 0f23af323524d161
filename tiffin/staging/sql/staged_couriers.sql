SELECT record_key AS courier_id, record AS courier_data, fetched_at AS update_ts
FROM last_fetched_records
WHERE feed = 'courier_pages'
