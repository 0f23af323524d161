SELECT DISTINCT order_ts AS ts,
    year(order_ts)::INTEGER AS year, month(order_ts)::INTEGER AS month,
    day(order_ts)::INTEGER AS day,
    replace(strftime(order_ts, '%H:%M:%S.%f'), '.000000', '') AS time, order_ts::DATE AS date
FROM order_fields
WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL
