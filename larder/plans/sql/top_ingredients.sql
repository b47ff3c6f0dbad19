WITH agg AS (
  SELECT ingredient_id, ingredient_name, count(DISTINCT product_id) AS n
  FROM product_ingredients GROUP BY ingredient_id, ingredient_name
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY n DESC, ingredient_name ASC NULLS LAST,
                                        ingredient_id ASC NULLS LAST) AS position
  FROM agg
)
SELECT position::INTEGER AS position, ingredient_name, n::INTEGER AS num_products,
       CASE WHEN ((SELECT count(DISTINCT product_id) FROM products)) > 0 THEN (((n) * 20000 + ((SELECT count(DISTINCT product_id) FROM products))) // (2 * ((SELECT count(DISTINCT product_id) FROM products)))) // 100 || '.' || lpad(((((n) * 20000 + ((SELECT count(DISTINCT product_id) FROM products))) // (2 * ((SELECT count(DISTINCT product_id) FROM products)))) % 100)::VARCHAR, 2, '0') || '%' END AS pct_products
FROM ranked WHERE position <= 20
