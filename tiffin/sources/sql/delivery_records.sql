SELECT page_id, position, record_key AS delivery_id, record
FROM page_records
WHERE feed = 'delivery_pages'
