-- Days since last order and the at-risk flag (as of 2025-01-01, 90 days).
WITH fo AS (
  SELECT order_id, customer_id,
         CASE WHEN order_date IS NULL
                   OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
              ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                            try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_date,
         status, total_amount, file_name, landed_at
  FROM shop_orders), dc AS (
  SELECT customer_id, first_name, last_name, email, city, state, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, first_name NULLS FIRST,
           last_name NULLS FIRST, email NULLS FIRST, city NULLS FIRST, state NULLS FIRST, segment NULLS FIRST) AS rn
    FROM shop_customers) WHERE rn = 1), stats AS (
  SELECT s.customer_id, s.first_order, s.last_order, s.total_spend, s.orders_count,
         dc.first_name, dc.last_name, dc.email
  FROM (SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
               CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_spend,
               CAST(count(*) AS BIGINT) AS orders_count
        FROM fo WHERE customer_id IS NOT NULL GROUP BY customer_id) s
  JOIN dc ON s.customer_id = dc.customer_id)
SELECT customer_id, last_order,
       CAST(date_diff('day', CAST(last_order AS DATE), DATE '2025-01-01') AS INTEGER) AS days_since_last_order,
       date_diff('day', CAST(last_order AS DATE), DATE '2025-01-01') > 90 AS at_risk
FROM stats
