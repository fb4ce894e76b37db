-- The five most recently landed order rows.
SELECT * FROM shop_orders ORDER BY landed_at DESC, order_id LIMIT 5
