-- A whole source table.
SELECT * FROM shop_orders
