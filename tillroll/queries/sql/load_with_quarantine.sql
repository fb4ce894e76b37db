-- Rows of every drop file, and how many of them are usable.
SELECT table_name, file_name, count(*) AS delivered, count(*) FILTER (WHERE NOT bad) AS loaded, count(*) FILTER (WHERE bad) AS quarantined
FROM (SELECT 'shop_customers' AS table_name, file_name, (customer_id IS NULL) AS bad FROM shop_customers
  UNION ALL SELECT 'shop_products' AS table_name, file_name, (product_id IS NULL) AS bad FROM shop_products
  UNION ALL SELECT 'shop_orders' AS table_name, file_name, (order_id IS NULL OR total_amount IS NULL OR (order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') OR coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_date), '%Y-%m-%d')) IS NULL) OR customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) AS bad FROM shop_orders
  UNION ALL SELECT 'shop_order_lines' AS table_name, file_name, (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)) AS bad FROM shop_order_lines
  UNION ALL SELECT 'shop_payments' AS table_name, file_name, (order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL) OR payment_amount IS NULL OR NOT regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?')) AS bad FROM shop_payments)
GROUP BY table_name, file_name
