-- Date-ordered daily revenue with its position.
WITH fo AS (
  SELECT order_id, customer_id,
         CASE WHEN order_date IS NULL
                   OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
              ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date,
         status, total_amount, file_name, landed_at
  FROM shop_orders), daily AS (
  SELECT CAST(order_date AS DATE) AS date,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_sales,
         CAST(count(order_id) AS BIGINT) AS total_orders,
         CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
  FROM fo WHERE order_date IS NOT NULL GROUP BY 1)
SELECT date, total_sales, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS day_index FROM daily
