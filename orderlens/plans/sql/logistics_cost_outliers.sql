-- logistics cost outliers: reference SQL (DuckDB) over the landed order_export table.
WITH lines AS (
  SELECT DISTINCT file_id, source_row, order_number, vendor, TRY_CAST(NULLIF(regexp_extract(smartlogistics_cost, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z', 1), '') AS DOUBLE) AS planned_cost,
    TRY_CAST(NULLIF(regexp_extract(act_smartlogistics_cost, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\z', 1), '') AS DOUBLE) AS actual_cost
  FROM order_export
),
kept AS (SELECT *, actual_cost - planned_cost AS variance FROM lines WHERE isfinite(planned_cost) AND isfinite(actual_cost)),
quartiles AS (SELECT vendor, quantile_cont(variance, 0.25) AS q1, quantile_cont(variance, 0.75) AS q3 FROM kept GROUP BY vendor),
limits AS (SELECT vendor, q1 - 1.5 * (q3 - q1) AS lower_limit, q3 + 1.5 * (q3 - q1) AS upper_limit FROM quartiles)
SELECT k.file_id, k.source_row, k.order_number, k.vendor, planned_cost, actual_cost, round(variance, 6), round(lower_limit, 6), round(upper_limit, 6)
FROM kept k JOIN limits l ON k.vendor IS NOT DISTINCT FROM l.vendor
WHERE variance < lower_limit - 0.0001 OR variance > upper_limit + 0.0001
