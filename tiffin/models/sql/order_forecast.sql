-- Which days are forecast, with their counts and baselines. The forecasts are not fixed.
SELECT restaurant_id, forecast_date, count(*) FILTER (order_day = forecast_date) AS actual,
    count(*) FILTER (order_day = forecast_date - 7) AS baseline
FROM (
    SELECT restaurant_id, order_ts::DATE AS order_day,
        DATE '2024-03-25' + unnest(range(7))::INTEGER AS forecast_date
    FROM order_fields
    WHERE order_status = 'CLOSED' AND restaurant.id IS NOT NULL
)
GROUP BY ALL
HAVING min(order_day) < '2024-03-25'
