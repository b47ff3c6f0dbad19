WITH bridges AS (
  SELECT 'allergens' AS taxonomy, allergen_id AS tag_id, product_id FROM product_allergens
  UNION ALL SELECT 'ingredients', ingredient_id, product_id FROM product_ingredients
  UNION ALL SELECT 'brands', brand_id, product_id FROM product_brands
  UNION ALL SELECT 'categories', category_id, product_id FROM product_categories
), listed AS (
  SELECT 'allergens' AS taxonomy, allergen_id AS tag_id, products FROM allergens_reference
  UNION ALL SELECT 'ingredients', ingredient_id, products FROM ingredients_reference
  UNION ALL SELECT 'brands', brand_id, products FROM brands_reference
  UNION ALL SELECT 'categories', category_id, products FROM categories_reference
), reported AS (
  SELECT taxonomy, tag_id, max(products) AS reported FROM listed WHERE tag_id IS NOT NULL
  GROUP BY taxonomy, tag_id
), observed AS (
  SELECT taxonomy, tag_id, count(DISTINCT product_id) AS observed FROM bridges GROUP BY taxonomy, tag_id
)
SELECT r.taxonomy, r.tag_id, r.reported::INTEGER AS reported, coalesce(o.observed, 0) AS observed,
       CASE WHEN r.reported <> 0 THEN coalesce(o.observed, 0) / r.reported END AS ratio
FROM reported r LEFT JOIN observed o USING (taxonomy, tag_id)
