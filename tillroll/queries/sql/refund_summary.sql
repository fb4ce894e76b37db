-- Monthly returned and cancelled orders and refunded lines, apart from sales.
WITH cur AS (
  SELECT *, CASE WHEN order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
                 ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
        FROM shop_orders) WHERE rn = 1),
refunds AS (SELECT order_id, count(*) AS n, sum(line_total) AS v FROM shop_order_lines WHERE quantity < 0 GROUP BY order_id),
o AS (SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, coalesce(lower(trim(status)), '') AS status, total_amount, r.n, r.v
      FROM cur LEFT JOIN refunds r ON r.order_id = cur.order_id WHERE order_time IS NOT NULL)
SELECT month,
       count(*) FILTER (WHERE status = 'returned') AS returned_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'returned'), 0) AS DECIMAL(28,2)) AS returned_value,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status = 'cancelled'), 0) AS DECIMAL(28,2)) AS cancelled_value,
       count(*) FILTER (WHERE status NOT IN ('returned', 'cancelled')) AS sales_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status NOT IN ('returned', 'cancelled')), 0) AS DECIMAL(28,2)) AS sales_value,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS refund_lines, CAST(coalesce(sum(v), 0) AS DECIMAL(28,2)) AS refund_value
FROM o GROUP BY month
