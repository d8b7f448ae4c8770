-- DuckDB reference SQL: sale lines as a share of sale lines plus violations
-- Tables are registered as views under their own names.
SELECT f AS fact_rows, v AS violations,
       CASE WHEN f + v = 0 THEN 0.0 ELSE CAST(f AS DOUBLE) / (f + v) END AS health_index
FROM (SELECT (SELECT count(*) FROM fact_sales) AS f, (SELECT count(*) FROM quality_issues) AS v)
