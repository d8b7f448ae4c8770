-- DuckDB reference SQL: the rows the sales load appends to fact_sales
-- Tables are registered as views under their own names.
WITH staged_sales AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_order_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS order_id,
         CASE WHEN regexp_full_match(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_customer_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS customer_id,
         CASE WHEN regexp_full_match(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_product_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS product_id,
         CASE WHEN regexp_full_match(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS sale_date,
         CASE WHEN regexp_full_match(regexp_replace(raw_quantity, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(raw_quantity, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+([.][0-9]*)?|[+-]?[.][0-9]+') THEN TRY_CAST(round(TRY_CAST(regexp_replace(raw_price, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38,12)), 2) AS DECIMAL(18,2)) END AS unit_price,
         batch_id, landed_at,
         trim(raw_customer_id, ' ') AS raw_customer_id_text,
         trim(raw_product_id, ' ') AS raw_product_id_text,
         trim(raw_sale_date, ' ') AS raw_sale_date_text,
         trim(raw_quantity, ' ') AS raw_quantity_text,
         trim(raw_price, ' ') AS raw_price_text
  FROM landing_sales
),
cust_keys AS (
  SELECT source_customer_id AS customer_id, min(customer_key) AS customer_key
  FROM dim_customer WHERE source_customer_id IS NOT NULL GROUP BY 1
), prod_keys AS (
  SELECT source_product_id AS product_id, min(product_key) AS product_key
  FROM dim_product WHERE source_product_id IS NOT NULL GROUP BY 1
), checked AS (
  SELECT s.*, ck.customer_key, pk.product_key,
         (s.quantity IS NULL OR s.quantity <= 0) AS r_quantity,
         (s.sale_date > DATE '2026-01-01') AS r_future,
         (ck.customer_key IS NULL) AS r_orphan,
         (pk.product_key IS NULL) AS r_product,
         (s.sale_date IS NULL OR s.sale_date < DATE '2020-01-01' OR s.sale_date > DATE '2030-12-31') AS r_calendar,
         (s.unit_price IS NULL OR s.unit_price < 0) AS r_price
  FROM staged_sales s
  LEFT JOIN cust_keys ck ON s.customer_id = ck.customer_id
  LEFT JOIN prod_keys pk ON s.product_id = pk.product_id
), judged AS (
  SELECT *, list_sort(list_distinct([
           CASE WHEN r_quantity THEN 'Invalid Quantity' END,
           CASE WHEN r_future THEN 'Future Sale Date' END,
           CASE WHEN r_orphan THEN 'Orphan Customer' END,
           CASE WHEN r_product THEN 'Unknown Product' END,
           CASE WHEN r_calendar THEN 'Date Not In Calendar' END,
           CASE WHEN r_price THEN 'Invalid Price' END,
           CASE WHEN order_id IS NULL THEN 'Unparsed Order Id' END])) AS reasons
  FROM checked
),
amounts AS (
  SELECT order_id, customer_key, product_key,
         CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key, quantity,
         CAST(quantity * unit_price AS DECIMAL(18,2)) AS revenue
  FROM judged WHERE len(reasons) = 0
), fresh AS (
  SELECT a.*, CAST(round(a.revenue * 0.60, 2) AS DECIMAL(18,2)) AS cost
  FROM amounts a
  WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.order_id = a.order_id AND f.product_key = a.product_key)
)
SELECT (SELECT coalesce(max(sales_key), 0) FROM fact_sales)
         + row_number() OVER (ORDER BY order_id, customer_key, product_key, date_key, quantity, revenue) AS sales_key,
       order_id, customer_key, product_key, date_key, quantity, revenue, cost,
       CAST(revenue - cost AS DECIMAL(18,2)) AS profit
FROM fresh
