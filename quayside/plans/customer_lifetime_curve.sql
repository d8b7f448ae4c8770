-- DuckDB reference SQL: share of customers still buying after each number of days, from those still active too
-- Tables are registered as views under their own names.
WITH bought AS (
    SELECT customer_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM fact_sales WHERE date_key BETWEEN 10000101 AND 99991231
), spans AS (
    SELECT min(day) AS first, max(day) AS last FROM bought WHERE day <= DATE '2026-01-01' GROUP BY customer_key
), lives AS (
    SELECT CAST(least(last, DATE '2025-07-05') - first AS INTEGER) AS duration_days, last <= DATE '2025-07-05' AS has_stopped
    FROM spans WHERE first <= DATE '2025-07-05'
), steps AS (
    SELECT duration_days, count(*) FILTER (has_stopped) AS stopped,
           (SELECT count(*) FROM lives longer WHERE longer.duration_days >= lives.duration_days) AS at_risk
    FROM lives GROUP BY duration_days
)
SELECT duration_days, at_risk, stopped, product(1 - stopped / at_risk) OVER (ORDER BY duration_days) AS survival
FROM steps WHERE stopped > 0
