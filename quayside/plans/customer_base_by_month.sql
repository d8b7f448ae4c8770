-- DuckDB reference SQL: customers whose first purchase is on or before each month end
-- Tables are registered as views under their own names.
WITH m AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2030-12-01', INTERVAL 1 MONTH)) AS DATE) AS month_start),
firsts AS (SELECT customer_key, min(date_key) AS first_key FROM fact_sales GROUP BY 1)
SELECT CAST(last_day(m.month_start) AS DATE) AS month_end,
       (SELECT count(*) FROM firsts WHERE first_key <= CAST(strftime(last_day(m.month_start), '%Y%m%d') AS INTEGER)) AS customers,
       (SELECT count(*) FROM firsts WHERE first_key // 100 = CAST(strftime(m.month_start, '%Y%m') AS INTEGER)) AS new_customers
FROM m
