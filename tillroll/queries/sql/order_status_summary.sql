-- Current orders per normalised status.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1)
SELECT nullif(lower(trim(status)), '') AS status, CAST(count(*) AS BIGINT) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_amount
FROM cur GROUP BY 1
