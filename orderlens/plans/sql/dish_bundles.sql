-- dish bundles: reference SQL (DuckDB) over the landed order_export table.
WITH baskets AS (
  SELECT DISTINCT order_number, regexp_replace(lower(regexp_replace(piece, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')), '^[0-9]+x[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '') AS dish
  FROM (SELECT order_number, unnest(string_split(items, ';')) AS piece FROM order_export WHERE order_number IS NOT NULL) AS p
  WHERE regexp_replace(piece, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') <> ''
),
total AS (SELECT COUNT(DISTINCT order_number) AS n FROM baskets),
dishes AS (SELECT dish, COUNT(*) AS n FROM baskets GROUP BY dish),
pairs AS (
  SELECT a.dish AS dish_a, b.dish AS dish_b, COUNT(*) AS orders
  FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.dish < b.dish GROUP BY 1, 2
)
SELECT dish_a, dish_b, orders, orders / t.n AS support, CAST(orders AS DOUBLE) * t.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN dishes a ON a.dish = dish_a JOIN dishes b ON b.dish = dish_b CROSS JOIN total t
WHERE orders * 1000 >= t.n
