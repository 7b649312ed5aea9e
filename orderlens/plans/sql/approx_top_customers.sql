-- approx top customers: reference SQL (DuckDB) over the landed order_export table.
SELECT customer_id, CAST(COUNT(*) AS DOUBLE) AS rows_estimate
FROM order_export WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_export)
