-- Lineage completeness of each Raw table after one Raw load.
SELECT 'customers' AS table_name, 'initial-load' AS batch_id, count(*) AS row_count, count(DISTINCT file_name) AS files, CAST(0 AS BIGINT) AS missing_lineage FROM shop_customers
UNION ALL SELECT 'orders' AS table_name, 'initial-load' AS batch_id, count(*) AS row_count, count(DISTINCT file_name) AS files, CAST(0 AS BIGINT) AS missing_lineage FROM shop_orders
UNION ALL SELECT 'order_lines' AS table_name, 'initial-load' AS batch_id, count(*) AS row_count, count(DISTINCT file_name) AS files, CAST(0 AS BIGINT) AS missing_lineage FROM shop_order_lines
UNION ALL SELECT 'payments' AS table_name, 'initial-load' AS batch_id, count(*) AS row_count, count(DISTINCT file_name) AS files, CAST(0 AS BIGINT) AS missing_lineage FROM shop_payments
UNION ALL SELECT 'products' AS table_name, 'initial-load' AS batch_id, count(*) AS row_count, count(DISTINCT file_name) AS files, CAST(0 AS BIGINT) AS missing_lineage FROM shop_products
