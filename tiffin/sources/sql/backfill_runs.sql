WITH RECURSIVE runs (workflow_key, run_number, cursor_before, cursor_after) AS (
    SELECT DISTINCT workflow_key, 0, NULL::TIMESTAMP, TIMESTAMP '2022-01-01' FROM version_log
    UNION ALL
    SELECT workflow_key, run_number + 1, cursor_after, list_max(min(update_ts, 10000))
    FROM runs JOIN version_log USING (workflow_key)
    WHERE update_ts > cursor_after
    GROUP BY ALL
)
SELECT workflow_key, run_number, cursor_before, cursor_after,
    count(*) AS versions, count(DISTINCT object_id) AS documents
FROM runs JOIN version_log USING (workflow_key)
WHERE update_ts > cursor_before AND update_ts <= cursor_after
GROUP BY ALL
