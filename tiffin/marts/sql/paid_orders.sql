-- Each order with sales, with its delivery and the tier of its courier's month.
WITH rated AS (
    SELECT *,
        avg(courier_rate) OVER (PARTITION BY courier_id, settlement_year, settlement_month)
            AS rate_avg
    FROM (
        SELECT order_key, settlement_year, settlement_month, sum(total_sum) AS takings
        FROM sales_with_orders
        GROUP BY ALL
    ) JOIN order_deliveries USING (order_key)
)
SELECT *, greatest(share * order_sum, minimum) AS order_pay, 0.95 * courier_tips_sum AS tip_pay
FROM rated ASOF JOIN pay_tiers ON rate_avg >= from_rating
