-- Every monthly report made anew from the rows that had landed before its day.
WITH o AS (SELECT order_id, landed_at, total_amount,
              CASE WHEN order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
              ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
           FROM shop_orders),
reports AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH,
                                               INTERVAL 1 MONTH)) AS DATE) AS reported_on FROM shop_orders),
known AS (SELECT reported_on, order_time, total_amount FROM reports JOIN o ON landed_at < reported_on
          QUALIFY row_number() OVER (PARTITION BY reported_on, order_id
                                     ORDER BY landed_at DESC, order_time DESC NULLS LAST, total_amount DESC NULLS LAST) = 1)
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, reported_on, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_sales
FROM known WHERE order_time IS NOT NULL AND reported_on > last_day(CAST(order_time AS DATE)) GROUP BY 1, 2
