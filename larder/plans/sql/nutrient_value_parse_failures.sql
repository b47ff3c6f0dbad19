SELECT nutrient_name, nutrient_value, count(*) AS rows,
       count(DISTINCT product_id) AS products
FROM product_nutrients
WHERE (nutrient_name LIKE '%\_100g' ESCAPE '\' OR nutrient_name LIKE '%\_serving' ESCAPE '\')
  AND nutrient_value IS NOT NULL AND NOT regexp_full_match(nutrient_value, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY nutrient_name, nutrient_value
