-- DuckDB reference SQL: phone shapes and how many pass the length rule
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
s AS (
  SELECT coalesce(regexp_replace(trim(raw_phone, ' '), '[0-9]', '9', 'g'), 'NULL') AS shape,
         CASE WHEN starts_with(trim(raw_phone, ' '), '07') THEN '254' || substring(trim(raw_phone, ' '), 2, 20)
              WHEN starts_with(trim(raw_phone, ' '), '+') THEN replace(trim(raw_phone, ' '), '+', '')
              ELSE trim(raw_phone, ' ') END AS clean_phone
  FROM landing_customers
)
SELECT shape, count(*) AS rows,
       count(*) FILTER (WHERE clean_phone IS NULL OR length(rtrim(clean_phone, ' ')) = 12) AS passing,
       min(clean_phone) AS example
FROM s GROUP BY shape
