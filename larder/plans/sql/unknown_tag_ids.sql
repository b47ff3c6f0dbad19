WITH bridges AS (
  SELECT 'allergens' AS taxonomy, allergen_id AS tag_id, product_id FROM product_allergens
  UNION ALL SELECT 'ingredients', ingredient_id, product_id FROM product_ingredients
  UNION ALL SELECT 'brands', brand_id, product_id FROM product_brands
  UNION ALL SELECT 'categories', category_id, product_id FROM product_categories
), listed AS (
  SELECT 'allergens' AS taxonomy, allergen_id AS tag_id FROM allergens_reference
  UNION SELECT 'ingredients', ingredient_id FROM ingredients_reference
  UNION SELECT 'brands', brand_id FROM brands_reference
  UNION SELECT 'categories', category_id FROM categories_reference
)
SELECT b.taxonomy, b.tag_id, count(*) AS rows, count(DISTINCT b.product_id) AS products
FROM bridges b WHERE b.tag_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.taxonomy = b.taxonomy AND l.tag_id = b.tag_id)
GROUP BY b.taxonomy, b.tag_id
