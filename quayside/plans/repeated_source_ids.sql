-- DuckDB reference SQL: source ids loaded more than once into a dimension
-- Tables are registered as views under their own names.
SELECT 'dim_customer' AS table_name, source_customer_id AS source_id, count(*) AS rows,
       list_sort(list(customer_key)) AS keys, count(DISTINCT customer_name) AS distinct_names
FROM dim_customer GROUP BY source_customer_id HAVING count(*) >= 2 OR source_customer_id IS NULL
UNION ALL
SELECT 'dim_product', source_product_id, count(*), list_sort(list(product_key)), count(DISTINCT product_name)
FROM dim_product GROUP BY source_product_id HAVING count(*) >= 2 OR source_product_id IS NULL
