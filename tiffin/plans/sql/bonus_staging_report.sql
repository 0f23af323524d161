SELECT c.workflow_key, last_id AS cursor_before, count(id) AS rows_read,
    count(id) FILTER (refused) AS rows_refused, count(id) FILTER (NOT refused) AS rows_loaded,
    coalesce(max(id), last_id) AS cursor_after
FROM stored_cursors AS c
LEFT JOIN loyalty_rows AS r ON r.workflow_key = c.workflow_key AND id > last_id
WHERE c.workflow_key LIKE 'bonus%'
GROUP BY c.workflow_key, last_id
