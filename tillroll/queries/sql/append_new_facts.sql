-- Earliest delivered row per order id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, customer_id NULLS FIRST,
         order_date NULLS FIRST, status NULLS FIRST, total_amount NULLS FIRST, file_name NULLS FIRST) AS rn
  FROM shop_orders) WHERE rn = 1
