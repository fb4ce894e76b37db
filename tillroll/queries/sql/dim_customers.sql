-- Customer dimension: first delivered row per customer id.
WITH dc AS (
  SELECT customer_id, first_name, last_name, email, city, state, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, first_name NULLS FIRST,
           last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST) AS rn
    FROM shop_customers) WHERE rn = 1)
SELECT dc.*, 'report' AS batch_id, 'Load_Dimensions' AS process_name FROM dc
