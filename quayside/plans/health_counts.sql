-- DuckDB reference SQL: four warehouse row counts
-- Tables are registered as views under their own names.
SELECT 'FactSales Count' AS metric, count(*) AS value FROM fact_sales
UNION ALL SELECT 'DimCustomer Count', count(*) FROM dim_customer
UNION ALL SELECT 'DimProduct Count', count(*) FROM dim_product
UNION ALL SELECT 'Logged DQ Violations', count(*) FROM quality_issues
