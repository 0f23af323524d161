SELECT product_id, count(*) AS items FROM all_payment_items WHERE product_id != '' GROUP BY ALL
