SELECT _id AS object_id,
    json_object(
        '_id', _id, 'login', login, 'name', name, 'phone', phone,
        'update_ts', date_trunc('second', update_ts)
    )::VARCHAR AS object_value,
    update_ts
FROM latest_users
