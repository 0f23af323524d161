SELECT *, max(update_ts) OVER (PARTITION BY workflow_key) AS next_cursor
FROM (
    SELECT workflow_key, change_id, object_id, update_ts
    FROM version_log JOIN stored_cursors USING (workflow_key)
    WHERE update_ts > last_time
    QUALIFY rank() OVER (PARTITION BY workflow_key ORDER BY update_ts) <= 10000
)
