-- DuckDB reference SQL: runs that started and never ended
-- Tables are registered as views under their own names.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM run_events),
runs AS (
  SELECT run_id, max(procedure_name) AS procedure_name,
         min(event_time) FILTER (WHERE status = 'RUNNING') AS started_at,
         count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS ends
  FROM ev GROUP BY run_id
)
SELECT r.run_id, r.procedure_name, r.started_at,
       CAST(floor((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(r.started_at)) / 3600000000.0) AS BIGINT) AS hours_open,
       EXISTS (SELECT 1 FROM ev s WHERE s.procedure_name = r.procedure_name AND s.status = 'SUCCESS'
               AND s.event_time > r.started_at AND s.run_id <> r.run_id) AS later_success
FROM runs r WHERE r.started_at IS NOT NULL AND r.ends = 0
