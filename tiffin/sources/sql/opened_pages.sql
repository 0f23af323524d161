-- Every page of every feed: whether it is good, its records, and where its sweep ends.
WITH fetched AS (
    SELECT 'restaurant_pages' AS feed, '_id' AS key_field, 1 AS ends_below, * FROM restaurant_pages
    UNION ALL BY NAME
    SELECT 'courier_pages' AS feed, '_id' AS key_field, 1 AS ends_below, * FROM courier_pages
    UNION ALL BY NAME
    SELECT 'delivery_pages' AS feed, 'delivery_id' AS key_field, 50 AS ends_below, *
    FROM delivery_pages
), parsed AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS page
    FROM fetched
), opened AS (
    SELECT *,
        coalesce(json_type(page) IN ('ARRAY', 'OBJECT'), false) AS good,
        CASE
            WHEN json_type(page) = 'ARRAY' THEN json_extract(page, '$[*]')
            WHEN json_type(page, '$.data') = 'ARRAY' THEN json_extract(page, '$.data[*]')
            WHEN json_type(page, '$.result') = 'ARRAY' THEN json_extract(page, '$.result[*]')
            ELSE []
        END AS records
    FROM parsed
)
SELECT * EXCLUDE (body, page),
    min(page_offset) FILTER (good AND len(records) < ends_below)
        OVER (PARTITION BY feed, sweep_id) AS end_offset,
    coalesce(page_offset > end_offset, false) AS past_end
FROM opened
