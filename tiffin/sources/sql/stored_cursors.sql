-- The position of each cursor load, or its first one.
SELECT workflow_key,
    coalesce(try_cast(workflow_settings ->> 'last_loaded_id' AS BIGINT), -1) AS last_id,
    coalesce(try_cast(workflow_settings ->> 'last_loaded_ts' AS TIMESTAMP), '2022-01-01')
        AS last_time
FROM unnest(['bonus_ranks', 'bonus_users', 'bonus_outbox',
             'restaurant_docs', 'user_docs', 'order_docs']) AS workflows (workflow_key)
LEFT JOIN load_cursors USING (workflow_key)
