WITH earlier AS (
    WITH restaurant_docs AS (SELECT * FROM restaurant_docs WHERE update_ts < '2024-02-01')
    SELECT * EXCLUDE (active_to) FROM ${product_dimension}
), batch AS (
    SELECT * EXCLUDE (active_to) FROM product_dimension
)
SELECT batch.*,
    CASE WHEN earlier.product_id IS NULL THEN 'inserted'
         WHEN earlier = batch THEN 'unchanged' ELSE 'updated' END AS outcome
FROM batch LEFT JOIN earlier ON earlier.product_id = batch.product_id
UNION ALL
SELECT *, 'kept' FROM earlier ANTI JOIN batch USING (product_id)
