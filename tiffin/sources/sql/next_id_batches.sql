SELECT workflow_key, id, max(id) OVER (PARTITION BY workflow_key) AS next_cursor
FROM (
    SELECT workflow_key, id
    FROM loyalty_rows JOIN stored_cursors USING (workflow_key)
    WHERE id > last_id
    QUALIFY row_number() OVER (PARTITION BY workflow_key ORDER BY id)
        <= CASE workflow_key WHEN 'bonus_ranks' THEN 1 WHEN 'bonus_users' THEN 100 ELSE 100000 END
)
