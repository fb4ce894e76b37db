-- Orders that no order line carries.
SELECT order_id, count(*) AS order_rows FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM shop_order_lines WHERE order_id IS NOT NULL)
GROUP BY order_id
