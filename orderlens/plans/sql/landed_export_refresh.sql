-- landed export refresh: reference SQL (DuckDB) over the landed tables.
WITH current_uploads AS (
  SELECT file_id FROM (
    SELECT file_id, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) AS rn
    FROM export_files) AS f
  WHERE rn = 1
)
SELECT DISTINCT * FROM order_export WHERE file_id IN (SELECT file_id FROM current_uploads)
