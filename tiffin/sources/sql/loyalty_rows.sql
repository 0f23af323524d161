-- Every row of the loyalty database, and whether staging refuses it.
SELECT 'bonus_ranks' AS workflow_key, id,
    (name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0) IS NOT TRUE AS refused
FROM bonus_ranks
UNION ALL
SELECT 'bonus_users', id, order_user_id IS NULL FROM bonus_users
UNION ALL
SELECT 'bonus_outbox', id, event_ts IS NULL OR event_type IS NULL OR event_value IS NULL
FROM bonus_outbox
