-- DuckDB reference SQL: audit rows without a usable record id
-- Tables are registered as views under their own names.
SELECT table_name, count(*) AS issues,
       count(*) FILTER (WHERE record_id IS NULL) AS null_record_ids,
       count(*) FILTER (WHERE record_id IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(record_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(record_id, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER) END IS NULL) AS unparseable_record_ids,
       (table_name = 'stg_Customers' AND count(*) FILTER (WHERE record_id IS NULL) > 0) AS blocks_all_loads
FROM quality_issues GROUP BY table_name
