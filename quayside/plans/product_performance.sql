-- DuckDB reference SQL: units, revenue, orders and customers per product
-- Tables are registered as views under their own names.
SELECT p.product_key, p.product_name, p.category, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue, count(DISTINCT f.order_id) AS orders,
       count(DISTINCT f.customer_key) AS customers,
       CAST(sum(f.revenue) AS DOUBLE) / sum(f.quantity) AS avg_unit_revenue
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.product_key, p.product_name, p.category
