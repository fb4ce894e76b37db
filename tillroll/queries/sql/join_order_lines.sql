-- Orders with their lines.
SELECT o.order_id, o.customer_id, o.total_amount, l.product_id, l.quantity, l.line_total
FROM shop_orders o JOIN shop_order_lines l ON o.order_id = l.order_id
