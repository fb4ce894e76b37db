-- Current bookmark of each stage, 1900-01-01 where none is set.
WITH stages(process_name) AS (VALUES ('Extract_Source_to_Raw'), ('Load_Dimensions'), ('Load_Facts'), ('Aggregate_Gold')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC,
                 last_processed_timestamp DESC NULLS LAST, last_batch_id DESC NULLS LAST) AS rn FROM bookmarks) WHERE rn = 1)
SELECT s.process_name, coalesce(l.last_processed_timestamp, TIMESTAMP '1900-01-01 00:00:00') AS last_processed_timestamp,
       l.last_batch_id
FROM stages s LEFT JOIN latest l ON s.process_name = l.process_name
