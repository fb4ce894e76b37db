-- Monthly basket figures of current orders.
WITH cur AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
o AS (SELECT order_id, CAST(date_trunc('month', CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END) AS DATE) AS month, total_amount FROM cur),
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM shop_order_lines WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT o.month, count(*) AS orders, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.u), 0) AS BIGINT) AS units,
       round(coalesce(sum(l.n), 0) / count(*), 4) AS lines_per_order,
       CAST(avg(o.total_amount) AS DECIMAL(22,6)) AS mean_order_value
FROM o LEFT JOIN l ON o.order_id = l.order_id
WHERE o.month IS NOT NULL GROUP BY o.month
