-- Keys occurring on more than one row, with occurrences and distinct versions.
SELECT 'shop_customers' AS table_name, o.k AS key_value, o.occurrences, v.versions
FROM (SELECT customer_id AS k, count(*) AS occurrences FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY 1) o
JOIN (SELECT customer_id AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_customers) WHERE customer_id IS NOT NULL GROUP BY 1) v ON o.k = v.k
WHERE o.occurrences > 1
UNION ALL
SELECT 'shop_products' AS table_name, o.k AS key_value, o.occurrences, v.versions
FROM (SELECT product_id AS k, count(*) AS occurrences FROM shop_products WHERE product_id IS NOT NULL GROUP BY 1) o
JOIN (SELECT product_id AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_products) WHERE product_id IS NOT NULL GROUP BY 1) v ON o.k = v.k
WHERE o.occurrences > 1
UNION ALL
SELECT 'shop_orders' AS table_name, o.k AS key_value, o.occurrences, v.versions
FROM (SELECT order_id AS k, count(*) AS occurrences FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1) o
JOIN (SELECT order_id AS k, count(*) AS versions FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY 1) v ON o.k = v.k
WHERE o.occurrences > 1
