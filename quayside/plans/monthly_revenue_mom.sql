-- DuckDB reference SQL: month-over-month change in revenue
-- Tables are registered as views under their own names.
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
c AS (SELECT make_date(CAST(date_key // 10000 AS INTEGER), CAST((date_key // 100) % 100 AS INTEGER), 1) AS month_start, sum(revenue) AS r FROM fact_sales GROUP BY 1)
SELECT m.month_start, CAST(coalesce(c.r, 0) AS DECIMAL(28,2)) AS revenue, CAST(coalesce(p.r, 0) AS DECIMAL(28,2)) AS prev_revenue,
       CASE WHEN coalesce(p.r, 0) = 0 THEN 0.0 ELSE CAST(coalesce(c.r, 0) - p.r AS DOUBLE) / CAST(p.r AS DOUBLE) END AS mom_variance
FROM m LEFT JOIN c ON c.month_start = m.month_start
LEFT JOIN c p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
