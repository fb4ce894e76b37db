-- Monthly counts of unpaid, underpaid, overpaid and settled current orders.
WITH b AS (
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1),
p AS (SELECT order_id, CAST(count(*) AS BIGINT) AS payments, sum(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?')
            THEN CAST(trim(payment_amount) AS DECIMAL(18,2)) END) AS paid
      FROM (SELECT DISTINCT * FROM shop_payments) GROUP BY order_id)
SELECT cur.order_id, cur.total_amount, coalesce(p.payments, 0) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS paid,
       CAST(cur.total_amount - CAST(coalesce(p.paid, 0) AS DECIMAL(28,2)) AS DECIMAL(29,2)) AS balance
FROM cur LEFT JOIN p ON cur.order_id = p.order_id
),
m AS (SELECT order_id, CAST(date_trunc('month', CASE WHEN order_date IS NULL
                 OR trim(order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(order_date), '%Y-%m-%d')) END) AS DATE) AS month FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1))
SELECT m.month, count(*) AS orders,
       count(*) FILTER (WHERE b.payments = 0) AS unpaid,
       count(*) FILTER (WHERE b.payments > 0 AND b.balance > 0) AS underpaid,
       count(*) FILTER (WHERE b.payments > 0 AND b.balance < 0) AS overpaid,
       count(*) FILTER (WHERE b.payments > 0 AND b.balance = 0) AS settled
FROM b JOIN m ON b.order_id = m.order_id
WHERE m.month IS NOT NULL GROUP BY m.month
