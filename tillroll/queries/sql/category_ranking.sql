-- Category revenue ranked.
WITH dp AS (
  SELECT product_id, product_name, category, sub_category, brand, unit_price, status FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY landed_at, product_name NULLS FIRST,
           category NULLS FIRST, sub_category NULLS FIRST, brand NULLS FIRST, unit_price NULLS FIRST,
           status NULLS FIRST) AS rn
    FROM shop_products) WHERE rn = 1), cat AS (
  SELECT dp.category, dp.sub_category, CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(28,2)) AS total_revenue
  FROM shop_order_lines l JOIN dp ON l.product_id = dp.product_id
  GROUP BY dp.category, dp.sub_category)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, category ASC NULLS LAST,
                                  sub_category ASC NULLS LAST) AS INTEGER) AS revenue_rank
FROM cat
