-- The verdicts of a run at the time in a one-row table run_time, which the caller defines.
WITH restaurant_docs AS (SELECT * FROM restaurant_docs WHERE update_ts < (FROM run_time)),
    user_docs AS (SELECT * FROM user_docs WHERE update_ts < (FROM run_time)),
    order_docs AS (SELECT * FROM order_docs WHERE update_ts < (FROM run_time)),
    courier_pages AS (SELECT * FROM courier_pages WHERE fetched_at < (FROM run_time)),
    delivery_pages AS (SELECT * FROM delivery_pages WHERE fetched_at < (FROM run_time))
SELECT * FROM ${screened_orders}
