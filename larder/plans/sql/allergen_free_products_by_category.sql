WITH members AS (
  SELECT DISTINCT cr.category_name, pc.product_id
  FROM product_categories pc JOIN categories_reference cr ON pc.category_id = cr.category_id
  WHERE cr.category_name IS NOT NULL
    AND pc.product_id IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
), flagged AS (
  SELECT m.*, m.product_id IN (SELECT product_id FROM product_allergens WHERE product_id IS NOT NULL)
           AS has_allergen
  FROM members m
)
SELECT category_name, count(*) AS products, count(*) FILTER (WHERE NOT has_allergen) AS allergen_free,
       count(*) FILTER (WHERE NOT has_allergen) / count(*) AS share
FROM flagged GROUP BY category_name
