SELECT name AS feed,
    (SELECT count(*) FROM opened_pages WHERE feed = name) AS pages,
    (SELECT count(*) FROM opened_pages WHERE feed = name AND NOT good) AS pages_failed,
    (SELECT count(*) FROM opened_pages WHERE feed = name AND good AND past_end) AS pages_ignored,
    (SELECT count(*) FROM page_records WHERE feed = name AND NOT past_end) AS records_read,
    (SELECT count(*) FROM page_records WHERE feed = name AND NOT past_end AND NOT valid_key)
        AS records_refused,
    (SELECT count(*) FROM last_fetched_records WHERE feed = name) AS rows_stored,
    (SELECT max(fetched_at) FROM last_fetched_records WHERE feed = name) AS last_updated
FROM unnest(['restaurant_pages', 'courier_pages', 'delivery_pages']) AS feeds (name)
