-- DuckDB reference SQL: rows per month of the facts and per audited table of the audit trail
-- Tables are registered as views under their own names.
SELECT 'fact_sales' AS target_table, CAST(CAST(trunc(date_key / 100) AS BIGINT) AS VARCHAR) AS partition_value, count(*) AS rows_stored
FROM fact_sales GROUP BY ALL
UNION ALL
SELECT 'quality_issues', table_name, count(*) FROM quality_issues GROUP BY ALL
