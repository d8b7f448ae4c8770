-- DuckDB reference SQL: profit margin per category over costed lines
-- Tables are registered as views under their own names.
SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(f.revenue) FILTER (WHERE f.cost IS NOT NULL), 0) AS DECIMAL(28,2)) AS costed_revenue,
       CAST(coalesce(sum(f.profit) FILTER (WHERE f.cost IS NOT NULL), 0) AS DECIMAL(28,2)) AS profit,
       CASE WHEN coalesce(sum(f.revenue) FILTER (WHERE f.cost IS NOT NULL), 0) <> 0
            THEN CAST(coalesce(sum(f.profit) FILTER (WHERE f.cost IS NOT NULL), 0) AS DOUBLE)
                 / CAST(sum(f.revenue) FILTER (WHERE f.cost IS NOT NULL) AS DOUBLE) END AS margin,
       CAST(count(*) FILTER (WHERE f.cost IS NOT NULL) AS DOUBLE) / count(*) AS costed_share
FROM fact_sales f JOIN dim_product p ON f.product_key = p.product_key
GROUP BY p.category
