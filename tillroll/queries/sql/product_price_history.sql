-- Every catalog revision with the period its price was current.
SELECT product_id, unit_price, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY product_id ORDER BY landed_at) AS valid_to
FROM (SELECT product_id, landed_at, max(unit_price) AS unit_price FROM shop_products GROUP BY product_id, landed_at)
