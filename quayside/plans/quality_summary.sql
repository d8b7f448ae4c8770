-- DuckDB reference SQL: violations per table, rule and detection day
-- Tables are registered as views under their own names.
SELECT table_name, rule_violated, CAST(detected_date AS DATE) AS evaluation_date, count(*) AS total_violations
FROM quality_issues GROUP BY 1, 2, 3
