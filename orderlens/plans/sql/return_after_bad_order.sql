-- return after bad order: reference SQL (DuckDB) over the settled order history.
WITH orders AS (
  SELECT customer_id, order_number, MIN(created_at) AS time,
    bool_or(COALESCE(lower(regexp_replace(delivery_status, '^[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) = 'red', false)) AS late,
    bool_or(COALESCE(isfinite(refund_amount) AND refund_amount > 0, false)) AS refunded
  FROM order_history WHERE customer_id IS NOT NULL AND order_number IS NOT NULL
  GROUP BY customer_id, order_number
),
judged AS (
  SELECT o.late, o.refunded,
    NOT EXISTS (SELECT 1 FROM orders e WHERE e.customer_id = o.customer_id AND e.time < o.time) AS first_order,
    EXISTS (SELECT 1 FROM orders n WHERE n.customer_id = o.customer_id AND n.time > o.time AND n.time <= o.time + INTERVAL 90 DAY) AS back
  FROM orders o
  WHERE o.time <= (SELECT MAX(created_at) FROM order_history) - INTERVAL 90 DAY
)
SELECT first_order, late, refunded, COUNT(*) AS orders, COUNT(*) FILTER (WHERE back) AS returned, COUNT(*) FILTER (WHERE back) / COUNT(*) AS return_rate
FROM judged GROUP BY first_order, late, refunded
