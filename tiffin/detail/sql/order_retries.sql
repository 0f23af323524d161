WITH verdicts (run) AS (
    (WITH run_time AS (SELECT TIMESTAMP '2024-01-15') SELECT 1, * FROM ${orders_screened_before})
    UNION ALL
    (WITH run_time AS (SELECT TIMESTAMP '2024-02-15') SELECT 2, * FROM ${orders_screened_before})
    UNION ALL
    (WITH run_time AS (SELECT TIMESTAMP '2024-03-15') SELECT 3, * FROM ${orders_screened_before})
    UNION ALL
    SELECT 4, * FROM screened_orders
)
SELECT order_key, min(run) AS first_seen_run, first(reject_reason ORDER BY run) AS first_reason,
    min(run) FILTER (reject_reason IS NULL) AS first_loaded_run
FROM verdicts
GROUP BY order_key
