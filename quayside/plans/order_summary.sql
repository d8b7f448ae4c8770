-- DuckDB reference SQL: an order-level rollup of the sale lines
-- Tables are registered as views under their own names.
SELECT order_id, count(*) AS lines, count(DISTINCT product_key) AS products, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT customer_key) AS customer_keys,
       min(date_key) AS first_date_key, max(date_key) AS last_date_key
FROM fact_sales GROUP BY order_id
