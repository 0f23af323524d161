SELECT restaurant.id AS restaurant_id, period, count(*) AS orders_count,
    count(DISTINCT "user".id) AS users
FROM (SELECT *, unnest([strftime(order_ts, '%Y-%m'), 'all']) AS period FROM order_fields)
WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL
    AND restaurant.id IS NOT NULL AND "user".id IS NOT NULL
GROUP BY ALL
