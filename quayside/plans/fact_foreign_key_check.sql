-- DuckDB reference SQL: fact references that resolve to no dimension row
-- Tables are registered as views under their own names.
SELECT sales_key, 'customer_key' AS key_name, CAST(customer_key AS BIGINT) AS key_value FROM fact_sales
WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer WHERE customer_key IS NOT NULL)
UNION ALL
SELECT sales_key, 'product_key', CAST(product_key AS BIGINT) FROM fact_sales
WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product WHERE product_key IS NOT NULL)
UNION ALL
SELECT sales_key, 'date_key', CAST(date_key AS BIGINT) FROM fact_sales
WHERE date_key IS NOT NULL AND date_key NOT IN (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER)
  FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d))
