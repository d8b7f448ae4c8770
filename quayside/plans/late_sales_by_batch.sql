-- DuckDB reference SQL: late-arriving order lines per batch
-- Tables are registered as views under their own names.
WITH s AS (
  SELECT batch_id, CASE WHEN regexp_full_match(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(regexp_replace(raw_sale_date, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END AS sale_date, landed_at FROM landing_sales
)
SELECT batch_id, count(*) AS lines, count(sale_date) AS dated,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(landed_at AS DATE)) > 7) AS late_lines,
       CAST(max(date_diff('day', sale_date, CAST(landed_at AS DATE))) AS INTEGER) AS max_lag_days
FROM s GROUP BY batch_id
