-- DuckDB reference SQL: customer ids used by order lines but missing from the dimension
-- Tables are registered as views under their own names.
WITH s AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS customer_id, CASE WHEN regexp_full_match(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS order_id,
         CASE WHEN regexp_full_match(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS sale_date, raw_customer_id
  FROM landing_sales
)
SELECT customer_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       list_sort(list_distinct(list(raw_customer_id))) AS raw_spellings
FROM s
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT source_customer_id FROM dim_customer WHERE source_customer_id IS NOT NULL)
GROUP BY customer_id
