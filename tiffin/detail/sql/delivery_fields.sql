-- The typed fields of each staged delivery; null where one is missing.
SELECT delivery_id, restaurant_id, texts[1] AS order_key, texts[2] AS courier_id,
    times[1] AS order_ts, times[2] AS delivery_ts,
    try_cast(delivery_data ->> 'sum' AS DECIMAL(19, 5)) AS bill,
    try_cast(delivery_data ->> 'tip_sum' AS DECIMAL(19, 5)) AS tip,
    try_cast(delivery_data ->> 'rate' AS DOUBLE) AS rate
FROM (
    SELECT *,
        [if(json_type(field) = 'VARCHAR', field ->> '$', NULL)
            FOR field IN json_extract(delivery_data, ['order_id', 'courier_id'])] AS texts,
        [try_cast(regexp_extract(field,
            '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP)
            FOR field IN json_extract_string(delivery_data, ['order_ts', 'delivery_ts'])] AS times
    FROM staged_deliveries
)
