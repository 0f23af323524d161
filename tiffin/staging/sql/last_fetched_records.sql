SELECT * FROM page_records
WHERE valid_key AND NOT past_end
QUALIFY row_number() OVER (PARTITION BY feed, record_key ORDER BY page_id DESC, position DESC) = 1
