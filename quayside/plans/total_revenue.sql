-- DuckDB reference SQL: revenue per calendar year with a grand total
-- Tables are registered as views under their own names.
SELECT CAST(date_key // 10000 AS INTEGER) AS calendar_year, CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact_sales GROUP BY ROLLUP (CAST(date_key // 10000 AS INTEGER))
