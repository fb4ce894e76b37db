-- Product dimension: first delivered catalog row per product id.
WITH dp AS (
  SELECT product_id, product_name, category, sub_category, brand, unit_price, status FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, product_name NULLS FIRST,
           category NULLS FIRST, sub_category NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
           status NULLS FIRST) AS rn
    FROM shop_products) WHERE rn = 1)
SELECT dp.*, 'report' AS batch_id FROM dp
