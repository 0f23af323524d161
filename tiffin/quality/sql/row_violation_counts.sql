WITH checks (table_name, rows_checked, broken) AS (
    SELECT 'bonus_ranks', count(*), [
        ('name', 'not_null', count(*) - count(name)),
        ('bonus_percent', 'not_null', count(*) - count(bonus_percent)),
        ('min_payment_threshold', 'not_null', count(*) - count(min_payment_threshold)),
        ('bonus_percent', 'non_negative', count(*) FILTER (bonus_percent < 0)),
        ('min_payment_threshold', 'non_negative', count(*) FILTER (min_payment_threshold < 0))
    ] FROM bonus_ranks
    UNION ALL
    SELECT 'bonus_users', count(*), [('order_user_id', 'not_null', count(*) - count(order_user_id))]
    FROM bonus_users
    UNION ALL
    SELECT 'bonus_outbox', count(*), [
        ('event_ts', 'not_null', count(*) - count(event_ts)),
        ('event_type', 'not_null', count(*) - count(event_type)),
        ('event_value', 'not_null', count(*) - count(event_value))
    ] FROM bonus_outbox
    UNION ALL
    SELECT 'restaurant_docs', count(*), [('update_ts', 'not_null', count(*) - count(update_ts))]
    FROM restaurant_docs
    UNION ALL
    SELECT 'user_docs', count(*), [('update_ts', 'not_null', count(*) - count(update_ts))]
    FROM user_docs
    UNION ALL
    SELECT 'order_docs', count(*), [('update_ts', 'not_null', count(*) - count(update_ts))]
    FROM order_docs
    UNION ALL
    SELECT feed, count(page_id), [
        (key_name, 'not_null', count(page_id) - count(record_key)),
        (key_name, 'max_length', count(*) FILTER (length(record_key) > 255))
    ]
    FROM (VALUES ('restaurant_pages', '_id'), ('courier_pages', '_id'),
        ('delivery_pages', 'delivery_id')) AS feeds (feed, key_name)
    LEFT JOIN page_records USING (feed)
    GROUP BY feed, key_name
)
SELECT table_name, one[1] AS column_name, one[2] AS rule, rows_checked, one[3] AS violations
FROM (SELECT *, unnest(broken) AS one FROM checks)
