WITH listed AS (
    SELECT *, unnest(items) AS item, unnest(range(len(items))) AS place
    FROM (SELECT *, json_extract(payload, '$.product_payments[*]') AS items FROM event_objects)
    WHERE event_type = 'bonus_transaction'
), typed AS (
    SELECT *,
        coalesce(try_cast(regexp_extract(item ->> 'quantity', '^(-?\d+)(\.0+)?$', 1) AS INTEGER), 0)
            AS quantity,
        [coalesce(try_cast(amount AS DECIMAL(19, 5)), 0)
            FOR amount IN json_extract_string(coalesce(item, 'null'),
                ['price', 'bonus_payment', 'bonus_grant'])] AS amounts
    FROM listed
)
SELECT id AS event_id, place::INTEGER AS position, event_ts,
    try_cast(payload ->> 'user_id' AS BIGINT) AS account_id,
    if(json_type(payload, 'order_id') = 'VARCHAR', payload ->> 'order_id', '') AS order_key,
    if(json_type(item, 'product_id') = 'VARCHAR', item ->> 'product_id', '') AS product_id,
    quantity, amounts[1]::DECIMAL(14, 2) AS price,
    (quantity * amounts[1])::DECIMAL(14, 2) AS total_sum,
    amounts[2]::DECIMAL(14, 2) AS bonus_payment, amounts[3]::DECIMAL(14, 2) AS bonus_grant
FROM typed
