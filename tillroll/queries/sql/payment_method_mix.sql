-- Payments per normalised method.
SELECT nullif(lower(trim(payment_method)), '') AS method, CAST(count(*) AS BIGINT) AS payments,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?')
            THEN CAST(trim(payment_amount) AS DECIMAL(18,2)) END), 0) AS DECIMAL(28,2)) AS amount,
       CAST(count(*) FILTER (WHERE (CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?')
            THEN CAST(trim(payment_amount) AS DECIMAL(18,2)) END) IS NULL) AS BIGINT) AS unusable
FROM shop_payments GROUP BY 1
