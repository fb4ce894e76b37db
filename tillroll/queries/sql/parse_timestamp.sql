-- Raw order date text and its parsed time.
SELECT order_id, order_date AS order_date_text,
       CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
FROM shop_orders
