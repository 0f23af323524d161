SELECT order_key, sale.product_id, sale.restaurant_id, order_ts, sale.price AS charged_price,
    menu.price::DECIMAL(14, 2) AS menu_price,
    ("count" * (charged_price - menu_price)::DECIMAL(24, 2))::DECIMAL(24, 2) AS overcharge
FROM sales_with_orders AS sale
LEFT JOIN price_history AS menu
    ON menu.restaurant_id = sale.restaurant_id AND menu.product_id = sale.product_id
    AND active_from <= order_ts AND order_ts < active_to
WHERE menu_price IS NULL OR menu_price != charged_price
