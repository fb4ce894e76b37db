-- Per stage: executions by outcome, mean duration and rows of successful runs.
WITH log AS (
  SELECT execution_id,
         arg_min(batch_id, (event_time, batch_id, process_name, layer)) AS batch_id,
         arg_min(process_name, (event_time, batch_id, process_name, layer)) AS process_name,
         arg_min(layer, (event_time, batch_id, process_name, layer)) AS layer,
         coalesce(arg_max(status, event_time) FILTER (WHERE status IN ('SUCCESS', 'FAILED')), 'STARTED') AS status,
         min(event_time) FILTER (WHERE status = 'STARTED') AS start_time,
         max(event_time) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS end_time,
         arg_max(rows_processed, event_time) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS rows_processed,
         arg_max(error_message, event_time) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) AS error_message
  FROM stage_events GROUP BY execution_id)
SELECT process_name, count(*) AS executions,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'STARTED') AS unfinished,
       avg(epoch_us(end_time) - epoch_us(start_time)) FILTER (WHERE end_time IS NOT NULL) / 1e6 AS mean_seconds,
       CAST(coalesce(sum(rows_processed) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS rows_succeeded
FROM log GROUP BY process_name
