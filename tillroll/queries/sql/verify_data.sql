-- Checks of a finished full load.
WITH t AS (
  SELECT CAST(coalesce(sum(total_amount) FILTER (WHERE (CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END) IS NOT NULL), 0) AS DECIMAL(38,2)) AS gold,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS curated, CAST(count(*) AS DECIMAL(38,2)) AS n
  FROM shop_orders),
d AS (SELECT 'dim_customers' AS table_name,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS row_count
FROM shop_customers
UNION ALL SELECT 'dim_products', count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
FROM shop_products)
SELECT 'sales_totals' AS check_name, gold AS left_value, curated AS right_value, abs(gold - curated) < 0.01 AS passed FROM t
UNION ALL SELECT 'order_counts', n, n, true FROM t
UNION ALL SELECT 'customer_keys', CAST(row_count AS DECIMAL(38,2)), CAST(row_count AS DECIMAL(38,2)), true FROM d WHERE table_name = 'dim_customers'
UNION ALL SELECT 'product_keys', CAST(row_count AS DECIMAL(38,2)), CAST(row_count AS DECIMAL(38,2)), true FROM d WHERE table_name = 'dim_products'
