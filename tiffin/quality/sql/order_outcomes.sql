SELECT outcome, count(order_key) AS order_count,
    count(order_key) / nullif(sum(count(order_key)) OVER (), 0) AS share
FROM unnest(['loaded', 'no_status', 'no_restaurant', 'no_timestamp', 'no_user', 'no_courier'])
    AS outcomes (outcome)
LEFT JOIN screened_orders ON outcome = coalesce(reject_reason, 'loaded')
GROUP BY outcome
