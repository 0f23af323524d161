SELECT order_key, courier_id, settlement_year, settlement_month, delivery_id, order_sum, rate_avg,
    share, order_pay::DECIMAL(16, 4) AS order_pay, minimum > share * order_sum AS minimum_applied,
    tip_pay::DECIMAL(16, 4) AS tip_pay
FROM paid_orders
