-- First delivered row per customer id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, first_name NULLS FIRST,
         last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST,
         file_name NULLS FIRST) AS rn
  FROM shop_customers) WHERE rn = 1
