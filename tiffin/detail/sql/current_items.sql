SELECT * FROM all_payment_items
QUALIFY row_number() OVER (
    PARTITION BY order_key, product_id ORDER BY event_id DESC, position DESC
) = 1
