SELECT * FROM bonus_outbox
WHERE id > -1 AND event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
