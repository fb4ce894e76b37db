-- Monthly sales of current orders per customer state.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
cc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC,
           first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, city DESC NULLS LAST,
           state DESC NULLS LAST, segment DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
       FROM shop_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
co AS (SELECT customer_id, total_amount,
              CASE WHEN order_date IS NULL
                        OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
                   ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                                 try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
       FROM cur)
SELECT CAST(date_trunc('month', co.order_time) AS DATE) AS month, cc.state, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(co.total_amount), 0) AS DECIMAL(28,2)) AS total_sales
FROM co JOIN cc ON co.customer_id = cc.customer_id
WHERE co.order_time IS NOT NULL GROUP BY 1, 2
