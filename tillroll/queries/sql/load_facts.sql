-- Rows written to each fact table.
SELECT table_name, row_count, 'initial-load' AS batch_id FROM (
SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM shop_orders
UNION ALL SELECT 'fact_order_lines', count(*) FROM shop_order_lines
UNION ALL SELECT 'fact_payments', count(*) FROM shop_payments)
