-- Total order amount over all Curated order rows.
SELECT CAST(sum(total_amount) AS DECIMAL(28,2)) AS total_amount_sum, count(*) AS rows FROM shop_orders
