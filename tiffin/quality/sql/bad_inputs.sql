SELECT * FROM (
    SELECT 'bonus_outbox' AS source, id AS row_id, -1 AS position,
        CASE
            WHEN event_ts IS NULL OR event_type IS NULL OR event_value IS NULL THEN 'null_column'
            WHEN event_type != 'bonus_transaction' THEN NULL
            WHEN json_type(if(json_valid(event_value), event_value, '0')) != 'OBJECT'
                THEN 'bad_json'
        END AS reason
    FROM bonus_outbox
    UNION ALL
    SELECT feed, page_id, -1, if(http_status = 200, 'bad_json', 'http_error')
    FROM opened_pages
    WHERE feed = 'delivery_pages' AND NOT good
    UNION ALL
    SELECT feed, page_id, position,
        CASE
            WHEN NOT valid_key THEN 'bad_key'
            WHEN try_cast(record ->> 'sum' AS DECIMAL(19, 5)) IS NULL
                OR try_cast(record ->> 'tip_sum' AS DECIMAL(19, 5)) IS NULL
                OR try_cast(record ->> 'rate' AS DOUBLE) IS NULL THEN 'bad_number'
        END
    FROM page_records
    WHERE feed = 'delivery_pages'
)
WHERE reason IS NOT NULL
