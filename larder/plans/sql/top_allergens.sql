WITH agg AS (
  SELECT a.allergen_id, r.allergen_name, count(DISTINCT a.product_id) AS n
  FROM product_allergens a LEFT JOIN allergens_reference r ON a.allergen_id = r.allergen_id
  GROUP BY a.allergen_id, r.allergen_name
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY n DESC, allergen_name ASC NULLS LAST,
                                        allergen_id ASC NULLS LAST) AS position
  FROM agg
)
SELECT position::INTEGER AS position, allergen_name, n::INTEGER AS num_products,
       CASE WHEN ((SELECT count(DISTINCT product_id) FROM products)) > 0 THEN (((n) * 20000 + ((SELECT count(DISTINCT product_id) FROM products))) // (2 * ((SELECT count(DISTINCT product_id) FROM products)))) // 100 || '.' || lpad(((((n) * 20000 + ((SELECT count(DISTINCT product_id) FROM products))) // (2 * ((SELECT count(DISTINCT product_id) FROM products)))) % 100)::VARCHAR, 2, '0') || '%' END AS pct_products
FROM ranked WHERE position <= 20
