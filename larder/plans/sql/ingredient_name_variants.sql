SELECT ingredient_id, count(DISTINCT ingredient_name)::INTEGER AS variants,
       list_sort(list(DISTINCT ingredient_name)) AS names
FROM product_ingredients
WHERE ingredient_id IS NOT NULL AND ingredient_name IS NOT NULL
GROUP BY ingredient_id HAVING count(DISTINCT ingredient_name) > 1
