-- Orders with their payments, unpaid orders kept.
SELECT o.order_id, o.total_amount, p.payment_method, p.payment_amount
FROM shop_orders o LEFT JOIN shop_payments p ON o.order_id = p.order_id
