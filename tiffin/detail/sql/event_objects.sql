-- The staged events whose payload is a JSON object.
SELECT * FROM (
    SELECT id, event_ts, event_type,
        CASE WHEN json_valid(event_value) THEN event_value END::JSON AS payload
    FROM staged_events
)
WHERE json_type(payload) = 'OBJECT'
