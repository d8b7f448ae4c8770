-- DuckDB reference SQL: staged products the product load rejects, with their reasons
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
, judged AS (
  SELECT *, list_sort(list_distinct(list_filter([
           CASE WHEN product_id IS NULL THEN 'Unparsed Id' END,
           CASE WHEN standard_price IS NULL OR standard_price < 0 THEN 'Invalid Price' END,
           CASE WHEN length(clean_product_name) > 150 OR length(category) > 100 THEN 'Value Too Long' END
         ], lambda x: x IS NOT NULL))) AS reasons
  FROM staged_products
)
SELECT product_id, clean_product_name, category, category_missing, standard_price, batch_id, landed_at,
       raw_price_text, reasons
FROM judged
WHERE len(reasons) > 0
