-- The staged orders with their status upper-cased and their date read.
SELECT *, _id AS order_key, upper(final_status) AS order_status,
    coalesce(restaurant.id, '') AS restaurant_id, coalesce("user".id, '') AS user_id,
    try_cast(regexp_extract("date",
        '^(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP) AS order_ts
FROM latest_orders
