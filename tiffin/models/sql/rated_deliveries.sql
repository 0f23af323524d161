SELECT courier_id, restaurant_id, courier_rate
FROM delivery_table JOIN staged_deliveries USING (delivery_id)
WHERE courier_id != '' AND courier_rate > 0
