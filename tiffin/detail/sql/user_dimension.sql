SELECT _id AS user_id, coalesce(name, '') AS user_name, coalesce(login, '') AS user_login
FROM latest_users
