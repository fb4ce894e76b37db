-- Fields of customers that changed between delivered versions.
WITH versions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, landed_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, segment DESC NULLS LAST) AS rn
                 FROM shop_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
pairs AS (
  SELECT customer_id, landed_at AS changed_at, row_number() OVER v AS version, first_name, lag(first_name) OVER v AS old_first_name, last_name, lag(last_name) OVER v AS old_last_name, email, lag(email) OVER v AS old_email, city, lag(city) OVER v AS old_city, state, lag(state) OVER v AS old_state, segment, lag(segment) OVER v AS old_segment
  FROM versions WINDOW v AS (PARTITION BY customer_id ORDER BY landed_at))
SELECT customer_id, changed_at, 'first_name' AS field, old_first_name AS old_value, first_name AS new_value FROM pairs WHERE version > 1 AND first_name IS DISTINCT FROM old_first_name
UNION ALL SELECT customer_id, changed_at, 'last_name' AS field, old_last_name AS old_value, last_name AS new_value FROM pairs WHERE version > 1 AND last_name IS DISTINCT FROM old_last_name
UNION ALL SELECT customer_id, changed_at, 'email' AS field, old_email AS old_value, email AS new_value FROM pairs WHERE version > 1 AND email IS DISTINCT FROM old_email
UNION ALL SELECT customer_id, changed_at, 'city' AS field, old_city AS old_value, city AS new_value FROM pairs WHERE version > 1 AND city IS DISTINCT FROM old_city
UNION ALL SELECT customer_id, changed_at, 'state' AS field, old_state AS old_value, state AS new_value FROM pairs WHERE version > 1 AND state IS DISTINCT FROM old_state
UNION ALL SELECT customer_id, changed_at, 'segment' AS field, old_segment AS old_value, segment AS new_value FROM pairs WHERE version > 1 AND segment IS DISTINCT FROM old_segment
