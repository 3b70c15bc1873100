-- Recency, frequency and spend scores of every buyer as of 2025-01-01.
WITH s AS (
  SELECT order_id, sum(quantity * unit_price) AS spend FROM (SELECT DISTINCT * FROM order_lines)
  GROUP BY order_id),
b AS (
  SELECT o.user_id, count(*) AS frequency, max(o.order_date) AS last_order_at,
         CAST(coalesce(sum(s.spend), 0) AS DECIMAL(38, 2)) AS monetary
  FROM shop_orders o LEFT JOIN s USING (order_id) WHERE o.user_id IS NOT NULL GROUP BY o.user_id),
r AS (
  SELECT *, CAST(DATE '2025-01-01' - CAST(last_order_at AS DATE) AS INTEGER) AS recency_days FROM b),
p AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days DESC, user_id) AS pr,
         row_number() OVER (ORDER BY frequency, user_id) AS pf,
         row_number() OVER (ORDER BY monetary, user_id) AS pm
  FROM r)
SELECT user_id, recency_days, CAST(frequency AS BIGINT) AS frequency, monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER)::VARCHAR
         || CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER)::VARCHAR AS segment
FROM p
