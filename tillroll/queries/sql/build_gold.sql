-- Rows written to each Gold table.
SELECT table_name, row_count, 'initial-load' AS batch_id FROM (
SELECT 'sales_summary_daily' AS table_name, count(*) AS row_count FROM (WITH fo AS (
  SELECT order_id, customer_id, CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date, status, total_amount, file_name, landed_at
  FROM shop_orders)
SELECT CAST(order_date AS DATE) AS order_date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_sales,
       count(order_id) AS total_orders, CAST(order_date AS DATE) AS date, 'report' AS batch_id
FROM fo WHERE order_date IS NOT NULL GROUP BY CAST(order_date AS DATE))
UNION ALL SELECT 'reporting_sales_wide' AS table_name, count(*) AS row_count FROM (WITH fo AS (
  SELECT order_id, customer_id, CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date, status, total_amount, file_name, landed_at
  FROM shop_orders), dc AS (
  SELECT customer_id, first_name, last_name, email, city, state, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, first_name NULLS FIRST,
           last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST) AS rn
    FROM shop_customers) WHERE rn = 1), dp AS (
  SELECT product_id, product_name, category, sub_category, brand, unit_price, status FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, product_name NULLS FIRST,
           category NULLS FIRST, sub_category NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
           status NULLS FIRST) AS rn
    FROM shop_products) WHERE rn = 1)
SELECT fo.order_id, fo.order_date, fo.status, fo.total_amount, dp.product_name, dp.category, dp.sub_category,
       dp.brand, l.quantity, l.line_total, dc.first_name, dc.last_name, dc.city, dc.state, dc.segment,
       p.payment_method, p.payment_amount, 'report' AS batch_id
FROM fo JOIN shop_order_lines l ON fo.order_id = l.order_id
JOIN dp ON l.product_id = dp.product_id
JOIN dc ON fo.customer_id = dc.customer_id
LEFT JOIN shop_payments p ON fo.order_id = p.order_id)
UNION ALL SELECT 'reporting_customer_stats' AS table_name, count(*) AS row_count FROM (WITH fo AS (
  SELECT order_id, customer_id, CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date, status, total_amount, file_name, landed_at
  FROM shop_orders), dc AS (
  SELECT customer_id, first_name, last_name, email, city, state, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, first_name NULLS FIRST,
           last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST) AS rn
    FROM shop_customers) WHERE rn = 1)
SELECT s.customer_id, s.first_order, s.last_order, s.total_spend, s.orders_count,
       dc.first_name, dc.last_name, dc.email, 'report' AS batch_id
FROM (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_spend, count(*) AS orders_count
      FROM fo WHERE customer_id IS NOT NULL GROUP BY customer_id) s
JOIN dc ON s.customer_id = dc.customer_id))
