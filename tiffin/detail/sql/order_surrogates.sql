-- The load that first brings each key. The ids themselves are not fixed.
SELECT _id AS order_key, min(if(update_ts < '2024-03-01', 1, 2)) AS first_load
FROM order_docs
GROUP BY _id
