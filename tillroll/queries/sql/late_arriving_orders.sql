-- Distinct order rows landed more than 48 hours after their order time.
WITH d AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT order_id, CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time, landed_at, file_name FROM d)
SELECT order_id, order_time, landed_at, file_name,
       CAST(floor((epoch_us(landed_at) - epoch_us(order_time)) / 86400000000) AS INTEGER) AS lag_days
FROM p WHERE order_time IS NOT NULL AND epoch_us(landed_at) - epoch_us(order_time) > 172800000000
