-- customer key conflicts: reference SQL (DuckDB) over the landed order_export table.
WITH pairs AS (
  SELECT DISTINCT customer_id, customer FROM order_export WHERE customer_id IS NOT NULL AND customer IS NOT NULL
)
SELECT 'id_names' AS kind, customer_id AS value, CAST(COUNT(*) AS BIGINT) AS distinct_count FROM pairs
GROUP BY customer_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'name_ids' AS kind, customer AS value, CAST(COUNT(*) AS BIGINT) AS distinct_count FROM pairs
GROUP BY customer HAVING COUNT(*) >= 2
