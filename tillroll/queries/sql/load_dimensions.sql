-- Rows written to each dimension.
SELECT table_name, row_count, 'initial-load' AS batch_id FROM (
SELECT 'dim_customers' AS table_name,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS row_count
FROM shop_customers
UNION ALL SELECT 'dim_products', count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
FROM shop_products)
