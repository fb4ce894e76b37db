-- Returned lines (negative quantity) per category and sub-category.
WITH dp AS (
  SELECT product_id, category, sub_category FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, product_name NULLS FIRST,
           category NULLS FIRST, sub_category NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
           status NULLS FIRST) AS rn
    FROM shop_products) WHERE rn = 1)
SELECT dp.category, dp.sub_category, count(*) AS return_lines, CAST(-coalesce(sum(l.quantity), 0) AS BIGINT) AS units_returned,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(28,2)) AS value_returned
FROM shop_order_lines l JOIN dp ON l.product_id = dp.product_id
WHERE l.quantity < 0
GROUP BY dp.category, dp.sub_category
