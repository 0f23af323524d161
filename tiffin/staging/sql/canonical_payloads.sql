-- json_normalize sorts keys but leaves '.0' on whole numbers, which the pattern drops outside text.
SELECT id,
    regexp_replace(json_normalize(CASE WHEN json_valid(event_value) THEN event_value END),
        '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS canonical
FROM bonus_outbox
