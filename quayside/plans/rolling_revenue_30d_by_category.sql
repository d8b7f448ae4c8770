-- DuckDB reference SQL: rolling 30-day revenue per product category and calendar day
-- Tables are registered as views under their own names.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date),
lines AS (
  SELECT p.category, CAST(TRY_STRPTIME(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, f.revenue
  FROM fact_sales f JOIN dim_product p ON p.product_key = f.product_key
),
daily AS (SELECT category, day, sum(revenue) AS r FROM lines WHERE day IS NOT NULL GROUP BY 1, 2),
groups AS (SELECT DISTINCT category FROM daily)
SELECT g.category, d.full_date, CAST(sum(daily.r) AS DECIMAL(28,2)) AS rolling_revenue
FROM groups g CROSS JOIN d
LEFT JOIN daily ON daily.category IS NOT DISTINCT FROM g.category
               AND daily.day BETWEEN d.full_date - INTERVAL 29 DAY AND d.full_date
GROUP BY g.category, d.full_date
