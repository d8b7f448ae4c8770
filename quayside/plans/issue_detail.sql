-- DuckDB reference SQL: every audit row
-- Tables are registered as views under their own names.
SELECT issue_id, run_id, table_name, record_id, rule_violated, bad_value, detected_date FROM quality_issues
