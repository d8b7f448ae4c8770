-- DuckDB reference SQL: the health index per calendar month
-- Tables are registered as views under their own names.
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
f AS (SELECT make_date(CAST(date_key // 10000 AS INTEGER), CAST((date_key // 100) % 100 AS INTEGER), 1) AS month_start, count(*) AS n FROM fact_sales GROUP BY 1),
v AS (SELECT CAST(date_trunc('month', detected_date) AS DATE) AS month_start, count(*) AS n FROM quality_issues GROUP BY 1)
SELECT m.month_start, coalesce(f.n, 0) AS fact_rows, coalesce(v.n, 0) AS violations,
       CASE WHEN coalesce(f.n, 0) + coalesce(v.n, 0) = 0 THEN 0.0
            ELSE CAST(coalesce(f.n, 0) AS DOUBLE) / (coalesce(f.n, 0) + coalesce(v.n, 0)) END AS health_index
FROM m LEFT JOIN f ON f.month_start = m.month_start LEFT JOIN v ON v.month_start = m.month_start
