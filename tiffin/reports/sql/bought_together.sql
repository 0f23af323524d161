-- Brute force: every pair of every basket.
WITH lines AS (
    SELECT order_key, product_id, count(*) OVER (PARTITION BY product_id) AS baskets,
        count(DISTINCT order_key) OVER () AS all_baskets
    FROM sales_with_orders
    WHERE order_status = 'CLOSED' AND "count" > 0
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    together / a.baskets AS confidence_a, together / b.baskets AS confidence_b,
    together * a.all_baskets / (a.baskets * b.baskets) AS lift
FROM lines AS a JOIN lines AS b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets, a.all_baskets
HAVING count(*) >= 3
