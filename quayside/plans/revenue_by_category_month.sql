-- DuckDB reference SQL: revenue, volume and orders per category and month
-- Tables are registered as views under their own names.
SELECT p.category, make_date(CAST(f.date_key // 10000 AS INTEGER), CAST((f.date_key // 100) % 100 AS INTEGER), 1) AS month,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       count(*) AS lines, count(DISTINCT f.order_id) AS orders
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY 1, 2
