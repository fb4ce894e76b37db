-- Raw payment amount text and its money value.
SELECT order_id, payment_amount AS payment_amount_text, CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+([.][0-9]{1,2})?')
            THEN CAST(trim(payment_amount) AS DECIMAL(18,2)) END AS payment_amount FROM shop_payments
