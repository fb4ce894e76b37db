-- Final daily summary of an incremental load: current orders per order day.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
p AS (SELECT CAST(CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS DATE) AS order_date, total_amount FROM cur)
SELECT order_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_sales, count(*) AS total_orders
FROM p WHERE order_date IS NOT NULL GROUP BY order_date
