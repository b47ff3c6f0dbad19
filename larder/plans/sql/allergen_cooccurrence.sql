WITH pairs AS (
  SELECT DISTINCT product_id, allergen_id FROM product_allergens
  WHERE product_id IS NOT NULL AND allergen_id IS NOT NULL
)
SELECT a.allergen_id AS allergen_a, b.allergen_id AS allergen_b, count(*) AS products
FROM pairs a JOIN pairs b ON a.product_id = b.product_id AND a.allergen_id < b.allergen_id
GROUP BY a.allergen_id, b.allergen_id
