SELECT 'restaurant_docs' AS workflow_key, change_id, _id AS object_id, update_ts
FROM restaurant_docs
UNION
SELECT 'user_docs', change_id, _id, update_ts FROM user_docs
UNION
SELECT 'order_docs', change_id, _id, update_ts FROM order_docs
