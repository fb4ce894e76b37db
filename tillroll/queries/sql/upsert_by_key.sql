-- Latest delivered row per order id.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, customer_id DESC NULLS LAST,
           order_date DESC NULLS LAST, status DESC NULLS LAST, total_amount DESC NULLS LAST,
           file_name DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1
