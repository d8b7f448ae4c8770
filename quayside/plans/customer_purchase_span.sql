-- DuckDB reference SQL: first and last purchase, active months and orders per customer
-- Tables are registered as views under their own names.
SELECT customer_key, min(CAST(TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS first_purchase_date, max(CAST(TRY_STRPTIME(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE)) AS last_purchase_date,
       count(DISTINCT make_date(CAST(date_key // 10000 AS INTEGER), CAST((date_key // 100) % 100 AS INTEGER), 1)) AS active_months, count(DISTINCT order_id) AS orders, count(*) AS lines
FROM fact_sales GROUP BY customer_key
