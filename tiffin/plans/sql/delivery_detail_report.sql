WITH earlier AS (
    WITH courier_pages AS (SELECT * FROM courier_pages WHERE fetched_at < '2024-03-01'),
        delivery_pages AS (SELECT * FROM delivery_pages WHERE fetched_at < '2024-03-01')
    SELECT * FROM ${delivery_detail_rows}
), compared AS (
    SELECT table_name, row_key, earlier.row_value AS was, later.row_value AS becomes
    FROM earlier FULL JOIN delivery_detail_rows AS later USING (table_name, row_key)
)
SELECT table_name, count(was) AS rows_before, count(becomes) FILTER (was IS NULL) AS rows_inserted,
    count(*) FILTER (was != becomes) AS rows_changed,
    if(table_name = 'dm_couriers', 0,
        (SELECT count(*) FROM staged_deliveries ANTI JOIN delivery_table USING (delivery_id))
    ) AS rows_rejected,
    count(row_key) AS rows_after
FROM unnest(['dm_couriers', 'dm_deliveries']) AS reported (table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
