-- Rows written to each Raw table.
SELECT table_name, row_count, 'initial-load' AS batch_id FROM (
SELECT 'customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, count(*) AS row_count FROM shop_order_lines
UNION ALL SELECT 'payments' AS table_name, count(*) AS row_count FROM shop_payments
UNION ALL SELECT 'products' AS table_name, count(*) AS row_count FROM shop_products)
