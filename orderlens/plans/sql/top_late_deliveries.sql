-- top late deliveries: reference SQL (DuckDB) over the landed order_export table.
WITH unique_rows AS (
  SELECT DISTINCT file_id, source_row, order_number, vendor, delivery_status, late_reason, late_remarks,
    COALESCE(CASE WHEN NOT isinf(TRY_CAST(NULLIF(regexp_extract(total_revenue, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z', 1), '') AS DOUBLE)) THEN TRY_CAST(NULLIF(regexp_extract(total_revenue, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z', 1), '') AS DOUBLE) END, 0) AS revenue, (COALESCE(lower(regexp_replace(delivery_status, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) = 'red', FALSE) OR COALESCE(regexp_replace(late_reason, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') NOT IN ('', 'nan'), FALSE) OR COALESCE(regexp_replace(late_remarks, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') NOT IN ('', 'nan'), FALSE)) AS is_late
  FROM order_export
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, file_id, source_row) AS INTEGER) AS rank, file_id, source_row,
  order_number, vendor, delivery_status, late_reason, late_remarks, revenue
FROM unique_rows WHERE is_late
ORDER BY rank LIMIT 20
