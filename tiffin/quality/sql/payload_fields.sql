SELECT event_type, entry.key AS field,
    CASE coalesce(json_type(entry.value), 'NULL')
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS event_count, min(event_ts) AS first_seen, max(event_ts) AS last_seen
FROM (SELECT *, unnest(map_entries(payload::MAP(VARCHAR, JSON))) AS entry FROM event_objects)
GROUP BY ALL
