-- Every order row with its order date parsed.
WITH fo AS (
  SELECT order_id, customer_id,
         CASE WHEN order_date IS NULL
                   OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
              ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date,
         status, total_amount, file_name, landed_at
  FROM shop_orders)
SELECT fo.*, 'report' AS batch_id FROM fo
