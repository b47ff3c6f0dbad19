WITH known AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
children AS (
  SELECT 'product_ingredients' AS table_name, product_id FROM product_ingredients
  UNION ALL SELECT 'product_allergens', product_id FROM product_allergens
  UNION ALL SELECT 'product_nutrients', product_id FROM product_nutrients
  UNION ALL SELECT 'product_brands', product_id FROM product_brands
  UNION ALL SELECT 'product_categories', product_id FROM product_categories
), names AS (
  SELECT unnest(['product_ingredients', 'product_allergens', 'product_nutrients',
                 'product_brands', 'product_categories']) AS table_name
)
SELECT n.table_name,
       count(c.product_id) FILTER (WHERE c.product_id IS NOT NULL AND k.product_id IS NULL) AS orphan_rows,
       count(DISTINCT c.product_id) FILTER (WHERE c.product_id IS NOT NULL AND k.product_id IS NULL)
         AS orphan_products,
       count(*) FILTER (WHERE c.table_name IS NOT NULL AND c.product_id IS NULL) AS null_id_rows
FROM names n LEFT JOIN children c USING (table_name)
LEFT JOIN known k ON c.product_id = k.product_id
GROUP BY n.table_name
