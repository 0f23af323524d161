SELECT workflow_key AS source, change_id, object_id, update_ts,
    greatest(TIMESTAMP '2022-01-01', max(update_ts) OVER (
        PARTITION BY workflow_key ORDER BY change_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS cursor_ts,
    change_id < max(change_id) OVER (PARTITION BY workflow_key, object_id) AS superseded
FROM version_log
QUALIFY update_ts IS NULL OR update_ts <= cursor_ts
