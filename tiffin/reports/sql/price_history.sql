WITH menus AS (
    SELECT _id, update_ts, menu, row_number() OVER in_order AS version,
        lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER in_order AS next_ts
    FROM (
        SELECT * FROM restaurant_docs
        WHERE update_ts > '2022-01-01'
        QUALIFY row_number() OVER (PARTITION BY _id, update_ts ORDER BY change_id DESC) = 1
    )
    WINDOW in_order AS (PARTITION BY _id ORDER BY update_ts)
), listings AS (
    SELECT _id AS restaurant_id, item._id AS product_id, version, update_ts, next_ts,
        arg_max(coalesce(item.price, 0), place) AS price
    FROM (SELECT *, unnest(menu) AS item, unnest(range(len(menu))) AS place FROM menus)
    WHERE item._id != ''
    GROUP BY ALL
), stretches AS (
    SELECT *, version - row_number() OVER (
        PARTITION BY restaurant_id, product_id, price ORDER BY version
    ) AS stretch
    FROM listings
)
SELECT restaurant_id, product_id, min(update_ts) AS active_from,
    arg_max(next_ts, version) AS active_to, price
FROM stretches
GROUP BY restaurant_id, product_id, price, stretch
