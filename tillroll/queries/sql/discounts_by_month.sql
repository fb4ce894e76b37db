-- Monthly revenue per category at the list price of the order time, and as charged.
WITH cur AS (
  SELECT *, CASE WHEN order_date IS NULL OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
                 ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(order_date), '%Y-%m-%d')) END AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
        FROM shop_orders) WHERE rn = 1),
priced AS (
  SELECT c.order_time, l.quantity, l.line_total,
         (SELECT max((p.landed_at, p.unit_price, p.category)) FROM shop_products p
          WHERE p.product_id = l.product_id AND p.landed_at <= c.order_time) AS price
  FROM shop_order_lines l JOIN cur c ON c.order_id = l.order_id
  WHERE c.order_time IS NOT NULL AND l.quantity IS NOT NULL AND l.line_total IS NOT NULL)
SELECT CAST(date_trunc('month', order_time) AS DATE) AS month, price[3] AS category, count(*) AS lines,
       CAST(sum(quantity * price[2]) AS DECIMAL(38,2)) AS list_value, CAST(sum(line_total) AS DECIMAL(28,2)) AS charged,
       CAST(sum(quantity * price[2]) - sum(line_total) AS DECIMAL(38,2)) AS discount
FROM priced WHERE price[2] IS NOT NULL GROUP BY ALL
