-- Row count of each source and audit table.
SELECT 'shop_customers' AS table_name, count(*) AS row_count FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_lines', count(*) FROM shop_order_lines
UNION ALL SELECT 'shop_payments', count(*) FROM shop_payments
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'stage_events', count(*) FROM stage_events
UNION ALL SELECT 'bookmarks', count(*) FROM bookmarks
