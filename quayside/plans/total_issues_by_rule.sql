-- DuckDB reference SQL: issues per table and rule with a grand total
-- Tables are registered as views under their own names.
SELECT table_name, rule_violated, count(*) AS total_issues
FROM quality_issues GROUP BY GROUPING SETS ((table_name, rule_violated), ())
