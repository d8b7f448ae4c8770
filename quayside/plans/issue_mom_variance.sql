-- DuckDB reference SQL: month-over-month change in logged issues
-- Tables are registered as views under their own names.
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
c AS (SELECT CAST(date_trunc('month', detected_date) AS DATE) AS month_start, count(*) AS n FROM quality_issues GROUP BY 1)
SELECT m.month_start, coalesce(c.n, 0) AS issues, coalesce(p.n, 0) AS prev_issues,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 0.0 ELSE (coalesce(c.n, 0) - p.n) / CAST(p.n AS DOUBLE) END AS mom_variance
FROM m LEFT JOIN c ON c.month_start = m.month_start
LEFT JOIN c p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
