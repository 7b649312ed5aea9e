-- double landed rows: reference SQL (DuckDB) over the landed order_export table.
SELECT file_id, source_row, any_value(order_number) AS order_number, CAST(COUNT(*) AS BIGINT) AS copies
FROM order_export GROUP BY file_id, source_row HAVING COUNT(*) >= 2
