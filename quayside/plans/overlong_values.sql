-- DuckDB reference SQL: staged text wider than its staging column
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
staged_products AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS product_id,
         trim(raw_product_name, ' ') AS clean_product_name,
         CASE WHEN trim(raw_category, ' ') IS NULL OR trim(raw_category, ' ') = '' THEN 'Unassigned'
              ELSE trim(raw_category, ' ') END AS category,
         (trim(raw_category, ' ') IS NULL OR trim(raw_category, ' ') = '') AS category_missing,
         CASE WHEN regexp_full_match(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?|[+-]?[.][0-9]+') THEN TRY_CAST(round(TRY_CAST(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS standard_price,
         batch_id, landed_at,
         trim(raw_price, ' ') AS raw_price_text
  FROM landing_products
),
customer_overlong AS (
  SELECT 'stg_Customers' AS table_name, c.column_name, CAST(customer_id AS VARCHAR) AS record_id,
         CAST(length(c.value) AS INTEGER) AS value_length, c.value, batch_id
  FROM staged_customers,
       (VALUES ('clean_name', 150), ('clean_phone', 50), ('clean_email', 150), ('country', 100)) AS w(column_name, width),
       LATERAL (SELECT w.column_name AS column_name,
                       CASE w.column_name WHEN 'clean_name' THEN clean_name WHEN 'clean_phone' THEN clean_phone
                            WHEN 'clean_email' THEN clean_email ELSE country END AS value) AS c
  WHERE length(c.value) > w.width
)
SELECT table_name, column_name, record_id, value_length, value, batch_id FROM customer_overlong
UNION ALL
SELECT 'stg_Products', 'clean_product_name', CAST(product_id AS VARCHAR), CAST(length(clean_product_name) AS INTEGER), clean_product_name, batch_id
FROM staged_products WHERE length(clean_product_name) > 150
UNION ALL
SELECT 'stg_Products', 'category', CAST(product_id AS VARCHAR), CAST(length(category) AS INTEGER), category, batch_id
FROM staged_products WHERE length(category) > 100
