-- The second run derives everything afresh, while the first run's rows stay and serve lookups.
WITH first_run AS (
    WITH restaurant_docs AS (SELECT * FROM restaurant_docs WHERE update_ts < '2024-03-02'),
        user_docs AS (SELECT * FROM user_docs WHERE update_ts < '2024-03-02'),
        order_docs AS (SELECT * FROM order_docs WHERE update_ts < '2024-03-02'),
        courier_pages AS (SELECT * FROM courier_pages WHERE fetched_at < '2024-03-02'),
        delivery_pages AS (SELECT * FROM delivery_pages WHERE fetched_at < '2024-03-02'),
        bonus_outbox AS (
            SELECT * FROM bonus_outbox
            WHERE id <= (SELECT max(id) FROM bonus_outbox WHERE event_ts < '2024-03-02')
        )
    SELECT (SELECT list(t) FROM ${delivery_table} AS t) AS deliveries,
        (SELECT list(t) FROM ${order_dimension} AS t) AS accepted,
        (SELECT list(product_id) FROM ${product_dimension}) AS products,
        (SELECT list(t) FROM ${daily_settlement} AS t) AS mart
), first_deliveries AS (SELECT unnest(deliveries, recursive := true) FROM first_run),
first_orders AS (SELECT unnest(accepted, recursive := true) FROM first_run),
first_mart AS (SELECT unnest(mart, recursive := true) FROM first_run),
order_couriers AS (
    SELECT order_key, arg_max(courier_id, delivery_id) AS courier_id
    FROM (
        SELECT * FROM delivery_table
        UNION ALL
        SELECT * FROM first_deliveries ANTI JOIN delivery_table USING (delivery_id)
    )
    GROUP BY order_key
), second_orders AS (
    SELECT order_key, order_status, order_ts, restaurant_id, user_id, order_couriers.courier_id
    FROM screened_orders JOIN order_couriers USING (order_key)
    WHERE coalesce(reject_reason, 'no_courier') = 'no_courier'
        AND order_couriers.courier_id IN (SELECT courier_id FROM courier_dimension)
), stored_orders AS (
    SELECT * FROM second_orders
    UNION ALL
    SELECT * FROM first_orders ANTI JOIN second_orders USING (order_key)
), recomputed AS (
    SELECT restaurant_id, restaurant_name, order_ts::DATE AS settlement_date,
        count(DISTINCT order_key) AS orders_count,
        sum(total_sum)::DECIMAL(14, 2) AS orders_total_sum,
        sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
        sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
        (0.25 * sum(total_sum))::DECIMAL(14, 2) AS order_processing_fee,
        sum(0.75 * total_sum - bonus_payment)::DECIMAL(14, 2) AS restaurant_reward_sum
    FROM current_items
    JOIN stored_orders USING (order_key)
    JOIN restaurant_dimension USING (restaurant_id)
    WHERE order_status = 'CLOSED'
        AND order_ts >= (SELECT coalesce(max(settlement_date), '1970-01-01') FROM first_mart)
        AND product_id IN (
            SELECT product_id FROM product_dimension UNION SELECT unnest(products) FROM first_run
        )
    GROUP BY ALL
)
SELECT * FROM recomputed
UNION ALL
SELECT * FROM first_mart ANTI JOIN recomputed USING (restaurant_id, settlement_date)
