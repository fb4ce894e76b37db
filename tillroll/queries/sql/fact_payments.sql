-- Every payment row, stamped with the batch.
SELECT order_id, payment_method, payment_amount, file_name, landed_at, 'report' AS batch_id FROM shop_payments
