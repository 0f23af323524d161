SELECT item.event_id, item.position, order_key, product_id, item.total_sum,
    winner.event_id AS winning_event_id, winner.total_sum AS winning_total_sum,
    (item.quantity, item.price, item.bonus_payment, item.bonus_grant)
        != (winner.quantity, winner.price, winner.bonus_payment, winner.bonus_grant) AS changed
FROM all_payment_items AS item JOIN current_items AS winner USING (order_key, product_id)
WHERE (item.event_id, item.position) != (winner.event_id, winner.position)
