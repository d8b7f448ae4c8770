-- DuckDB reference SQL: distinct customers with a purchase in the 30 days ending on each calendar day
-- Tables are registered as views under their own names.
WITH bought AS (
    SELECT DISTINCT customer_key, CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM fact_sales WHERE date_key BETWEEN 10000101 AND 99991231
), days AS (
    SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)
SELECT full_date, count(DISTINCT customer_key) AS active_customers
FROM days LEFT JOIN bought ON day BETWEEN full_date - 29 AND full_date
GROUP BY full_date
