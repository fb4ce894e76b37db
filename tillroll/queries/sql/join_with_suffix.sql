-- Orders with payments; clashing payment columns suffixed.
SELECT o.order_id, o.customer_id, CASE WHEN o.order_date IS NULL
                 OR trim(o.order_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', 'NaT') THEN NULL
            ELSE coalesce(try_strptime(trim(o.order_date), '%Y-%m-%d %H:%M:%S'),
                          try_strptime(trim(o.order_date), '%Y-%m-%d')) END AS order_date, o.status, o.total_amount,
       o.file_name, o.landed_at, p.payment_method, p.payment_amount, p.file_name AS file_name_pay,
       p.landed_at AS landed_at_pay
FROM shop_orders o JOIN shop_payments p ON o.order_id = p.order_id
