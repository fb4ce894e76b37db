-- Orders and distinct buyers per normalised order status (plain SQL, any engine).
SELECT lower(trim(status)) AS status, count(*) AS orders, count(DISTINCT customer_id) AS customers
FROM shop_orders
GROUP BY lower(trim(status))
