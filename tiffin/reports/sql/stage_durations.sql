SELECT restaurant_id, from_status, to_status, count(*) AS transitions,
    sum(micros) / 1e6 / count(*) AS mean_seconds, median(micros) / 1e6 AS median_seconds,
    max(micros) / 1e6 AS max_seconds
FROM (
    SELECT restaurant_id, upper(statuses[i].status) AS from_status,
        upper(statuses[i + 1].status) AS to_status,
        epoch_us(statuses[i + 1].dttm) - epoch_us(statuses[i].dttm) AS micros
    FROM (SELECT restaurant_id, statuses, unnest(range(1, len(statuses))) AS i FROM order_fields)
)
WHERE from_status IS NOT NULL AND to_status IS NOT NULL AND micros IS NOT NULL
GROUP BY ALL
