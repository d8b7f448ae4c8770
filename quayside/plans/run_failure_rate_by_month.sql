-- DuckDB reference SQL: failures and unfinished runs per procedure and month
-- Tables are registered as views under their own names.
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM run_events
), runlog AS (
  SELECT run_id, max(procedure_name) AS procedure_name,
         min(event_time) FILTER (WHERE status = 'RUNNING') AS run_date,
         arg_max(status, (event_time, event_id)) AS status,
         arg_max(rows_processed, (event_time, event_id)) AS last_processed,
         arg_max(rows_rejected, (event_time, event_id)) AS last_rejected,
         max(event_time) FILTER (WHERE status <> 'RUNNING') AS ended
  FROM ev GROUP BY run_id
), run_log AS (
  SELECT run_id, procedure_name, run_date, status,
         CASE WHEN status = 'SUCCESS' THEN last_processed END AS rows_processed,
         CASE WHEN status = 'SUCCESS' THEN last_rejected END AS rows_rejected,
         CAST(floor(epoch_us(ended) / 1000000) - floor(epoch_us(run_date) / 1000000) AS BIGINT) AS duration_seconds
  FROM runlog
)
SELECT procedure_name, CAST(date_trunc('month', run_date) AS DATE) AS month_start, count(*) AS runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS unfinished,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS DOUBLE) / count(*) AS failure_rate
FROM run_log WHERE run_date IS NOT NULL GROUP BY 1, 2
