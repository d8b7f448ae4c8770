-- DuckDB reference SQL: rolling 30-day revenue per calendar day
-- Tables are registered as views under their own names.
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS DATE) AS full_date),
daily AS (SELECT CAST(TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day, sum(revenue) AS r FROM fact_sales WHERE CAST(TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) IS NOT NULL GROUP BY 1)
SELECT d.full_date, CAST(sum(daily.r) AS DECIMAL(28,2)) AS rolling_revenue
FROM d LEFT JOIN daily ON daily.day BETWEEN d.full_date - INTERVAL 29 DAY AND d.full_date
GROUP BY d.full_date
