SELECT _id AS object_id,
    regexp_replace(json_normalize(json_object(
        '_id', _id, 'final_status', final_status, 'date', "date", 'restaurant', restaurant,
        'user', "user", 'cost', cost, 'order_items', order_items,
        'statuses', [
            CASE WHEN s IS NOT NULL THEN {status: s.status, dttm: date_trunc('second', s.dttm)} END
            FOR s IN statuses
        ],
        'update_ts', date_trunc('second', update_ts)
    )), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS object_value,
    update_ts
FROM latest_orders
