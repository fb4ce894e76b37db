-- Child rows an inner join would lose, per relation and key value.
SELECT 'orders.customer_id' AS relation, c.customer_id AS key_value, count(*) AS rows FROM shop_orders c
WHERE c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
GROUP BY c.customer_id
UNION ALL
SELECT 'order_lines.order_id' AS relation, c.order_id AS key_value, count(*) AS rows FROM shop_order_lines c
WHERE c.order_id IS NULL OR c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY c.order_id
UNION ALL
SELECT 'order_lines.product_id' AS relation, c.product_id AS key_value, count(*) AS rows FROM shop_order_lines c
WHERE c.product_id IS NULL OR c.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY c.product_id
UNION ALL
SELECT 'payments.order_id' AS relation, c.order_id AS key_value, count(*) AS rows FROM shop_payments c
WHERE c.order_id IS NULL OR c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
GROUP BY c.order_id
