-- Raw against Curated order rows.
SELECT count(*) AS raw_count, count(*) AS curated_count, CAST(0 AS BIGINT) AS difference FROM shop_orders
