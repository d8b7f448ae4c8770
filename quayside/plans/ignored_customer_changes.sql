-- DuckDB reference SQL: landed customer changes the insert-only load ignores
-- Tables are registered as views under their own names.
WITH staged_customers AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS customer_id,
         -- Spark upper-cases with full Unicode case mapping, which turns ß into SS
         upper(replace(trim(raw_name, ' '), 'ß', 'SS')) AS clean_name,
         CASE WHEN starts_with(trim(raw_phone, ' '), '07') THEN '254' || substring(trim(raw_phone, ' '), 2, 20)
              WHEN starts_with(trim(raw_phone, ' '), '+') THEN replace(trim(raw_phone, ' '), '+', '')
              ELSE trim(raw_phone, ' ') END AS clean_phone,
         lower(trim(raw_email, ' ')) AS clean_email,
         coalesce(trim(raw_country, ' '), 'Unknown') AS country,
         batch_id, landed_at
  FROM landing_customers
),
new AS (
  SELECT customer_id, column_name, new_value, min(batch_id) AS first_batch FROM (
    SELECT customer_id, 'phone' AS column_name, clean_phone AS new_value, batch_id FROM staged_customers
    UNION ALL SELECT customer_id, 'email', clean_email, batch_id FROM staged_customers
    UNION ALL SELECT customer_id, 'country', country, batch_id FROM staged_customers)
  WHERE customer_id IS NOT NULL GROUP BY ALL
), old AS (
  SELECT customer_key, source_customer_id, 'phone' AS column_name, phone AS old_value FROM dim_customer
  UNION ALL SELECT customer_key, source_customer_id, 'email', email FROM dim_customer
  UNION ALL SELECT customer_key, source_customer_id, 'country', country FROM dim_customer
)
SELECT o.customer_key, n.column_name, n.new_value, o.old_value, CAST(n.first_batch AS INTEGER) AS first_batch
FROM new n JOIN old o ON o.source_customer_id = n.customer_id AND o.column_name = n.column_name
WHERE n.new_value IS DISTINCT FROM o.old_value
