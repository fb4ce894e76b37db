-- Lines, units and revenue per brand.
WITH dp AS (
  SELECT product_id, product_name, category, sub_category, brand, unit_price, status FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, product_name NULLS FIRST,
           category NULLS FIRST, sub_category NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
           status NULLS FIRST) AS rn
    FROM shop_products) WHERE rn = 1)
SELECT dp.brand, CAST(count(*) AS BIGINT) AS lines, CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(28,2)) AS total_revenue
FROM shop_order_lines l JOIN dp ON l.product_id = dp.product_id
GROUP BY dp.brand
