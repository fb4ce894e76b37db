-- Latest delivered row per non-null customer id.
SELECT customer_id, first_name, last_name, email, city, state, segment, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, first_name DESC NULLS LAST,
         last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
         segment DESC NULLS LAST) AS rn
  FROM shop_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
