-- Daily totals with the day copied under a second name.
WITH p AS (SELECT CAST(CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS DATE) AS d, order_id, total_amount FROM shop_orders)
SELECT d AS order_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_sales, count(order_id) AS total_orders,
       d AS date
FROM p WHERE d IS NOT NULL GROUP BY d
