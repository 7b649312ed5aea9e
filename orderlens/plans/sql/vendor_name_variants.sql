-- vendor name variants: reference SQL (DuckDB) over the landed order_export table.
WITH raw AS (
  SELECT vendor, lower(regexp_replace(regexp_replace(vendor, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS normal_form, CAST(COUNT(*) AS BIGINT) AS rows
  FROM order_export WHERE vendor IS NOT NULL GROUP BY vendor
)
SELECT vendor, normal_form, rows FROM raw
WHERE normal_form IN (SELECT normal_form FROM raw GROUP BY normal_form HAVING COUNT(*) >= 2)
