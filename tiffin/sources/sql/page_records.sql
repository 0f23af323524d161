-- Every record of every good page, as canonical JSON.
SELECT feed, key_field, page_id, restaurant_id, fetched_at, past_end, place::INTEGER AS position,
    if(json_type(element, key_field) = 'VARCHAR', element ->> key_field, NULL) AS record_key,
    coalesce(length(record_key) BETWEEN 1 AND 255, false) AS valid_key,
    regexp_replace(json_normalize(coalesce(element, 'null')),
        '("(?:[^"\\]|\\.)*")|(\d)\.0\b', '\1\2', 'g') AS record
FROM (SELECT *, unnest(records) AS element, unnest(range(len(records))) AS place FROM opened_pages)
