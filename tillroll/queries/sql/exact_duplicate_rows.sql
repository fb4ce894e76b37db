-- Rows, distinct rows and surplus copies per source.
SELECT t AS table_name, r AS rows, d AS distinct_rows, r - d AS surplus FROM (
  SELECT 'shop_customers' AS t, (SELECT count(*) FROM shop_customers) AS r,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS d
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders))
  UNION ALL SELECT 'shop_order_lines', (SELECT count(*) FROM shop_order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_lines))
  UNION ALL SELECT 'shop_payments', (SELECT count(*) FROM shop_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_payments))
  UNION ALL SELECT 'shop_products', (SELECT count(*) FROM shop_products), (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_products)))
