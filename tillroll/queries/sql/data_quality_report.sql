-- Known defects per source and check.
WITH o AS (
  SELECT 'orders.customer_id' AS relation, 'orders' AS t, count(*) AS n FROM shop_orders
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'order_lines.order_id', 'order_lines', count(*) FROM shop_order_lines
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_lines.product_id', 'order_lines', count(*) FROM shop_order_lines
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'payments.order_id', 'payments', count(*) FROM shop_payments
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL))
SELECT 'shop_customers' AS table_name, 'null_key' AS "check", count(*) FILTER (WHERE customer_id IS NULL) AS bad_rows FROM shop_customers
UNION ALL SELECT 'shop_orders', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_order_lines', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_order_lines
UNION ALL SELECT 'shop_payments', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_payments
UNION ALL SELECT 'shop_products', 'null_key', count(*) FILTER (WHERE product_id IS NULL) FROM shop_products
UNION ALL SELECT 'shop_customers', 'repeated_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id)
UNION ALL SELECT 'shop_products', 'repeated_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id)
UNION ALL SELECT 'shop_orders', 'repeated_key', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id)
UNION ALL SELECT 'shop_customers', 'exact_copy', (SELECT count(*) FROM shop_customers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers))
UNION ALL SELECT 'shop_orders', 'exact_copy', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
UNION ALL SELECT 'shop_order_lines', 'exact_copy', (SELECT count(*) FROM shop_order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_lines))
UNION ALL SELECT 'shop_payments', 'exact_copy', (SELECT count(*) FROM shop_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments))
UNION ALL SELECT 'shop_products', 'exact_copy', (SELECT count(*) FROM shop_products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products))
UNION ALL SELECT 'shop_' || t, 'orphan', sum(n) FROM o GROUP BY t
UNION ALL SELECT 'shop_orders', 'bad_date', count(*) FILTER (WHERE order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT')) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'bad_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_payments', 'bad_amount', count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?') THEN CAST(trim(payment_amount) AS DECIMAL(18,2)) END) IS NULL) FROM shop_payments
