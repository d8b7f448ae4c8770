-- DuckDB reference SQL: the five most frequent bad values per table and rule
-- Tables are registered as views under their own names.
SELECT table_name, rule_violated, CAST(rn AS INTEGER) AS rank, bad_value, issues, records FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, rule_violated ORDER BY issues DESC, bad_value) AS rn
  FROM (SELECT table_name, rule_violated, bad_value, count(*) AS issues, count(DISTINCT record_id) AS records
        FROM quality_issues WHERE bad_value IS NOT NULL GROUP BY 1, 2, 3))
WHERE rn <= 5
