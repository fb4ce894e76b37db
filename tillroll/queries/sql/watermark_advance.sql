-- Bookmarks after loading the order delta past the Load_Facts bookmark.
WITH stages(process_name) AS (VALUES ('Extract_Source_to_Raw'), ('Load_Dimensions'), ('Load_Facts'), ('Aggregate_Gold')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY process_name ORDER BY updated_at DESC,
                 last_processed_timestamp DESC NULLS LAST, last_batch_id DESC NULLS LAST) AS rn FROM bookmarks) WHERE rn = 1),
cur AS (SELECT s.process_name, coalesce(l.last_processed_timestamp, TIMESTAMP '1900-01-01 00:00:00') AS ts, l.last_batch_id
        FROM stages s LEFT JOIN latest l ON s.process_name = l.process_name),
delta AS (SELECT max(o.landed_at) AS until FROM shop_orders o
          WHERE o.landed_at > (SELECT ts FROM cur WHERE process_name = 'Load_Facts'))
SELECT cur.process_name,
       CASE WHEN cur.process_name = 'Load_Facts' AND delta.until > cur.ts THEN delta.until ELSE cur.ts END
         AS last_processed_timestamp,
       CASE WHEN cur.process_name = 'Load_Facts' AND delta.until > cur.ts THEN 'delta-load' ELSE cur.last_batch_id END
         AS last_batch_id
FROM cur, delta
