-- Every order line row, stamped with the batch.
SELECT order_id, product_id, quantity, line_total, file_name, landed_at, 'report' AS batch_id FROM shop_order_lines
