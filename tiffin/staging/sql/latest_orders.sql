SELECT * EXCLUDE (change_id) FROM order_docs
WHERE update_ts > '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC, change_id DESC) = 1
