-- DuckDB reference SQL: a profile of every landing feed column
-- Tables are registered as views under their own names.
SELECT 'landing_customers' AS table_name, 'raw_customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_customer_id IS NOT NULL AND regexp_full_match(raw_customer_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_customer_id) AS distinct_values,
       CAST(max(length(raw_customer_id)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_customer_id IS NOT NULL AND NOT regexp_full_match(raw_customer_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_customers
UNION ALL
SELECT 'landing_customers' AS table_name, 'raw_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_name IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_name IS NOT NULL AND regexp_full_match(raw_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_name) AS distinct_values,
       CAST(max(length(raw_name)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_customers
UNION ALL
SELECT 'landing_customers' AS table_name, 'raw_phone' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_phone IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_phone IS NOT NULL AND regexp_full_match(raw_phone, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_phone) AS distinct_values,
       CAST(max(length(raw_phone)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_customers
UNION ALL
SELECT 'landing_customers' AS table_name, 'raw_email' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_email IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_email IS NOT NULL AND regexp_full_match(raw_email, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_email) AS distinct_values,
       CAST(max(length(raw_email)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_customers
UNION ALL
SELECT 'landing_customers' AS table_name, 'raw_country' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_country IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_country IS NOT NULL AND regexp_full_match(raw_country, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_country) AS distinct_values,
       CAST(max(length(raw_country)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_customers
UNION ALL
SELECT 'landing_products' AS table_name, 'raw_product_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_product_id IS NOT NULL AND regexp_full_match(raw_product_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_product_id) AS distinct_values,
       CAST(max(length(raw_product_id)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_product_id IS NOT NULL AND NOT regexp_full_match(raw_product_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_products
UNION ALL
SELECT 'landing_products' AS table_name, 'raw_product_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_product_name IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_product_name IS NOT NULL AND regexp_full_match(raw_product_name, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_product_name) AS distinct_values,
       CAST(max(length(raw_product_name)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_products
UNION ALL
SELECT 'landing_products' AS table_name, 'raw_category' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_category IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_category IS NOT NULL AND regexp_full_match(raw_category, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_category) AS distinct_values,
       CAST(max(length(raw_category)) AS INTEGER) AS max_length,
       CAST(NULL AS BIGINT) AS unparseable
FROM landing_products
UNION ALL
SELECT 'landing_products' AS table_name, 'raw_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_price IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_price IS NOT NULL AND regexp_full_match(raw_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_price) AS distinct_values,
       CAST(max(length(raw_price)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_price IS NOT NULL AND NOT regexp_full_match(raw_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?|[+-]?[.][0-9]+') THEN TRY_CAST(round(TRY_CAST(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END IS NULL) AS unparseable
FROM landing_products
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_order_id IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_order_id IS NOT NULL AND regexp_full_match(raw_order_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_order_id) AS distinct_values,
       CAST(max(length(raw_order_id)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_order_id IS NOT NULL AND NOT regexp_full_match(raw_order_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_sales
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_customer_id IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_customer_id IS NOT NULL AND regexp_full_match(raw_customer_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_customer_id) AS distinct_values,
       CAST(max(length(raw_customer_id)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_customer_id IS NOT NULL AND NOT regexp_full_match(raw_customer_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_sales
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_product_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_product_id IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_product_id IS NOT NULL AND regexp_full_match(raw_product_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_product_id) AS distinct_values,
       CAST(max(length(raw_product_id)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_product_id IS NOT NULL AND NOT regexp_full_match(raw_product_id, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_sales
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_sale_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_sale_date IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_sale_date IS NOT NULL AND regexp_full_match(raw_sale_date, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_sale_date) AS distinct_values,
       CAST(max(length(raw_sale_date)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_sale_date IS NOT NULL AND NOT regexp_full_match(raw_sale_date, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END IS NULL) AS unparseable
FROM landing_sales
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_quantity' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_quantity IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_quantity IS NOT NULL AND regexp_full_match(raw_quantity, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_quantity) AS distinct_values,
       CAST(max(length(raw_quantity)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_quantity IS NOT NULL AND NOT regexp_full_match(raw_quantity, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_quantity, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_quantity, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable
FROM landing_sales
UNION ALL
SELECT 'landing_sales' AS table_name, 'raw_price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE raw_price IS NULL) AS nulls,
       count(*) FILTER (WHERE raw_price IS NOT NULL AND regexp_full_match(raw_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blanks,
       count(DISTINCT raw_price) AS distinct_values,
       CAST(max(length(raw_price)) AS INTEGER) AS max_length,
       count(*) FILTER (WHERE raw_price IS NOT NULL AND NOT regexp_full_match(raw_price, '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AND CASE WHEN regexp_full_match(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?|[+-]?[.][0-9]+') THEN TRY_CAST(round(TRY_CAST(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END IS NULL) AS unparseable
FROM landing_sales
