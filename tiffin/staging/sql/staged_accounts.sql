SELECT * FROM bonus_users WHERE id > -1 AND order_user_id IS NOT NULL
