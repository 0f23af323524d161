-- The rows of the courier and delivery tables, each as its key and one comparable value.
SELECT 'dm_couriers' AS table_name, courier_id AS row_key, to_json(c)::VARCHAR AS row_value
FROM courier_dimension AS c
UNION ALL
SELECT 'dm_deliveries', delivery_id, to_json(d)::VARCHAR FROM delivery_table AS d
