SELECT _id AS object_id,
    regexp_replace(json_normalize(json_object(
        '_id', _id, 'name', name, 'menu', menu, 'update_ts', date_trunc('second', update_ts)
    )), '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS object_value,
    update_ts
FROM latest_restaurants
