-- DuckDB reference SQL: the rows the product load appends to dim_product
-- Tables are registered as views under their own names.
WITH staged_products AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS product_id,
         trim(raw_product_name, ' ') AS clean_product_name,
         CASE WHEN trim(raw_category, ' ') IS NULL OR trim(raw_category, ' ') = '' THEN 'Unassigned'
              ELSE trim(raw_category, ' ') END AS category,
         (trim(raw_category, ' ') IS NULL OR trim(raw_category, ' ') = '') AS category_missing,
         CASE WHEN regexp_full_match(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?|[+-]?[.][0-9]+') THEN TRY_CAST(round(TRY_CAST(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS standard_price,
         batch_id, landed_at,
         trim(raw_price, ' ') AS raw_price_text
  FROM landing_products
)
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product)
         + row_number() OVER (ORDER BY product_id NULLS FIRST, clean_product_name NULLS FIRST, category NULLS FIRST,
                                       standard_price NULLS FIRST) AS product_key,
       product_id AS source_product_id, clean_product_name AS product_name, category, standard_price
FROM staged_products
WHERE product_id IS NOT NULL
  AND standard_price IS NOT NULL AND standard_price >= 0
  AND coalesce(length(clean_product_name), 0) <= 150 AND length(category) <= 100
  AND product_id NOT IN (SELECT source_product_id FROM dim_product WHERE source_product_id IS NOT NULL)
