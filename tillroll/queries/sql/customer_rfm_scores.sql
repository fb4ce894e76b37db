-- Customers with scores from the share of customers strictly below them in each measure.
WITH cur AS (
  SELECT *, CASE WHEN order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
              ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
        FROM shop_orders) WHERE rn = 1),
c AS (SELECT customer_id, max(order_time) AS last_order, count(*) AS orders,
             CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_spend
      FROM cur WHERE customer_id IS NOT NULL AND order_time IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
