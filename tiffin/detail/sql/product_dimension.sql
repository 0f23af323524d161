SELECT product_id, restaurant_id, product_name, trunc(price)::DECIMAL(14, 2) AS product_price,
    update_ts AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM menu_entries
WHERE restaurant_id != ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY restaurant_id DESC, place DESC) = 1
