-- backfill customer: reference SQL (DuckDB) over the landed tables.
WITH RECURSIVE alias_index AS (
  SELECT regexp_replace(regexp_replace(regexp_replace(replace(lower(regexp_replace(alias, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')), '&', 'and'), '[^\p{L}\p{N}_]+', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g') AS key, arg_min(canonical, alias) AS canonical
  FROM header_aliases WHERE alias IS NOT NULL AND canonical IS NOT NULL GROUP BY 1
),
cells AS (
  SELECT file_id, CAST(generate_subscripts(headers, 1) AS INTEGER) AS position, unnest(headers) AS header
  FROM export_files
),
named AS (
  SELECT c.file_id, c.position, c.header, COALESCE(a.canonical, k.key) AS base, a.canonical IS NOT NULL AS renamed
  FROM cells c
  CROSS JOIN LATERAL (SELECT regexp_replace(regexp_replace(regexp_replace(replace(lower(regexp_replace(CASE WHEN COALESCE(regexp_replace(c.header, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '') = '' THEN 'Unnamed: ' || (c.position - 1) ELSE c.header END, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')), '&', 'and'), '[^\p{L}\p{N}_]+', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g') AS key) k
  LEFT JOIN alias_index a ON a.key = k.key
),
dedupe AS (
  SELECT file_id, 0 AS position, CAST([] AS VARCHAR[]) AS taken, CAST(NULL AS VARCHAR) AS name
  FROM (SELECT DISTINCT file_id FROM named) f
  UNION ALL
  SELECT n.file_id, n.position,
    list_append(d.taken, list_filter(list_transform(range(1, len(d.taken) + 2),
                    lambda k: CASE WHEN k = 1 THEN n.base ELSE n.base || '_' || k END),
                lambda c: NOT list_contains(d.taken, c))[1]),
    list_filter(list_transform(range(1, len(d.taken) + 2),
                    lambda k: CASE WHEN k = 1 THEN n.base ELSE n.base || '_' || k END),
                lambda c: NOT list_contains(d.taken, c))[1]
  FROM dedupe d JOIN named n ON n.file_id = d.file_id AND n.position = d.position + 1
),
conformed AS (
SELECT n.file_id, n.position, n.header, d.name, n.renamed
FROM named n JOIN dedupe d ON d.file_id = n.file_id AND d.position = n.position
),
layout AS (
  SELECT f.file_id, COALESCE(list(c.name) FILTER (WHERE c.name IS NOT NULL), []) AS names
  FROM export_files f LEFT JOIN conformed c ON c.file_id = f.file_id GROUP BY f.file_id
),
rows AS (SELECT DISTINCT file_id, source_row, customer_id, customer FROM order_export),
flagged AS (
  SELECT r.*, l.names IS NOT NULL AND list_contains(l.names, 'customer_id') AND NOT list_contains(l.names, 'customer') AS only_id,
         l.names IS NOT NULL AND list_contains(l.names, 'customer') AND NOT list_contains(l.names, 'customer_id') AS only_name
  FROM rows r LEFT JOIN layout l ON l.file_id = r.file_id
)
SELECT file_id, source_row,
  CASE WHEN only_name THEN COALESCE(customer, 'nan') ELSE customer_id END AS customer_id,
  CASE WHEN only_id THEN COALESCE(customer_id, 'nan') ELSE customer END AS customer
FROM flagged
