-- Gold daily sales total against the Curated order total.
WITH fo AS (
  SELECT order_id, customer_id, CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date,
         status, total_amount, file_name, landed_at
  FROM shop_orders),
g AS (SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE order_date IS NOT NULL), 0) AS DECIMAL(28,2)) AS gold_total,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS curated_total FROM fo)
SELECT gold_total, curated_total, CAST(gold_total - curated_total AS DECIMAL(29,2)) AS difference,
       CASE WHEN abs(gold_total - curated_total) < 0.01 THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM g
