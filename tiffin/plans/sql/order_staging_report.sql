SELECT c.workflow_key, last_time AS cursor_before, count(change_id) AS versions_read,
    count(DISTINCT object_id) AS documents_upserted,
    coalesce(max(update_ts), last_time) AS cursor_after
FROM stored_cursors AS c
LEFT JOIN version_log AS v ON v.workflow_key = c.workflow_key AND update_ts > last_time
WHERE c.workflow_key LIKE '%docs'
GROUP BY c.workflow_key, last_time
