-- Brute force: every user that each user can reach.
WITH RECURSIVE handles AS (
    SELECT * FROM (
        SELECT _id, 'login' AS kind, lower(trim(login, ' ')) AS handle FROM latest_users
        UNION ALL
        SELECT _id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM latest_users
    )
    WHERE handle != ''
), links AS (
    SELECT DISTINCT a._id AS here, b._id AS there
    FROM handles AS a JOIN handles AS b USING (kind, handle)
), reachable (user_id, other) AS (
    SELECT _id, _id FROM latest_users
    UNION
    SELECT user_id, there FROM reachable JOIN links ON here = other
)
SELECT user_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY user_id
