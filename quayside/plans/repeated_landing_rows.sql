-- DuckDB reference SQL: exact repeats per landing table and batch
-- Tables are registered as views under their own names.
SELECT table_name, batch_id, repeated_groups, CAST(extra_rows AS BIGINT) AS extra_rows FROM (
SELECT 'landing_customers' AS table_name, batch_id, count(*) AS repeated_groups, sum(n - 1) AS extra_rows
FROM (SELECT raw_customer_id, raw_name, raw_phone, raw_email, raw_country, batch_id, landed_at, count(*) AS n FROM landing_customers GROUP BY ALL HAVING count(*) >= 2)
GROUP BY batch_id
UNION ALL
SELECT 'landing_products' AS table_name, batch_id, count(*) AS repeated_groups, sum(n - 1) AS extra_rows
FROM (SELECT raw_product_id, raw_product_name, raw_category, raw_price, batch_id, landed_at, count(*) AS n FROM landing_products GROUP BY ALL HAVING count(*) >= 2)
GROUP BY batch_id
UNION ALL
SELECT 'landing_sales' AS table_name, batch_id, count(*) AS repeated_groups, sum(n - 1) AS extra_rows
FROM (SELECT raw_order_id, raw_customer_id, raw_product_id, raw_sale_date, raw_quantity, raw_price, batch_id, landed_at, count(*) AS n FROM landing_sales GROUP BY ALL HAVING count(*) >= 2)
GROUP BY batch_id
)
