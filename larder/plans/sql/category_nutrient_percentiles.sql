WITH rows AS (
  SELECT DISTINCT c.category_id, c.product_id, n.nutrient_name, n.nutrient_value
  FROM product_categories c JOIN product_nutrients n ON c.product_id = n.product_id
  WHERE n.nutrient_name IN ('carbohydrates_serving', 'proteins_serving', 'energy-kcal_serving')
    AND c.product_id IN (SELECT product_id FROM products)
)
SELECT category_id, product_id, nutrient_name, nutrient_value,
       percent_rank() OVER (PARTITION BY category_id, nutrient_name
                            ORDER BY nutrient_value::DOUBLE ASC NULLS LAST) AS percentile
FROM rows
