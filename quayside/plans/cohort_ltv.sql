-- DuckDB reference SQL: revenue per first-purchase cohort and activity month
-- Tables are registered as views under their own names.
WITH f AS (SELECT customer_key, make_date(CAST(date_key // 10000 AS INTEGER), CAST((date_key // 100) % 100 AS INTEGER), 1) AS activity_month, revenue FROM fact_sales),
c AS (SELECT customer_key, min(activity_month) AS cohort_month FROM f GROUP BY 1),
cells AS (SELECT c.cohort_month, f.activity_month, count(DISTINCT f.customer_key) AS customers,
                 CAST(sum(f.revenue) AS DECIMAL(28,2)) AS revenue
          FROM f JOIN c ON f.customer_key = c.customer_key GROUP BY 1, 2)
SELECT cohort_month, activity_month, customers, revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY activity_month) AS DECIMAL(28,2)) AS cumulative_revenue
FROM cells
