-- Order rows landed after the fact-loading bookmark.
WITH b AS (SELECT coalesce((SELECT last_processed_timestamp FROM (
             SELECT *, row_number() OVER (ORDER BY updated_at DESC, last_processed_timestamp DESC NULLS LAST) AS rn
             FROM bookmarks WHERE process_name = 'Load_Facts') WHERE rn = 1), TIMESTAMP '1900-01-01') AS since)
SELECT o.* FROM shop_orders o, b WHERE o.landed_at > b.since
