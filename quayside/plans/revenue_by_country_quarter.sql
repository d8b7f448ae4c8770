-- DuckDB reference SQL: revenue and active customers per country and quarter
-- Tables are registered as views under their own names.
SELECT c.country, CAST(f.date_key // 10000 AS INTEGER) AS calendar_year,
       CAST(((f.date_key // 100) % 100 - 1) // 3 + 1 AS INTEGER) AS calendar_quarter,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(f.profit) AS DECIMAL(28,2)) AS profit,
       count(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2, 3
