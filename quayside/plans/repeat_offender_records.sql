-- DuckDB reference SQL: records flagged in two or more runs for one rule
-- Tables are registered as views under their own names.
SELECT table_name, record_id, rule_violated, count(DISTINCT run_id) AS runs, count(*) AS issues,
       min(detected_date) AS first_detected, max(detected_date) AS last_detected
FROM quality_issues WHERE record_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(DISTINCT run_id) >= 2
