SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS order_month,
    list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) / 1e6)) AS durations
FROM delivery_fields
WHERE delivery_ts >= order_ts
GROUP BY ALL
