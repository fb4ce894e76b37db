-- The current version of a replaced table.
SELECT * FROM shop_orders
