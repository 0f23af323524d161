SELECT order_key, reject_reason,
    coalesce(CASE reject_reason
        WHEN 'no_status' THEN final_status WHEN 'no_restaurant' THEN restaurant_id
        WHEN 'no_timestamp' THEN "date" WHEN 'no_user' THEN user_id ELSE courier_id
    END, '') AS failed_value
FROM screened_orders
WHERE reject_reason IS NOT NULL
