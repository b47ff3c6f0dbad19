WITH RECURSIVE tree(product_id, depth, parent_id, node) AS (
  SELECT child_id, 1, NULL::VARCHAR, unnest(json_extract(p, '$.ingredients[*]'))
  FROM admitted_products WHERE json_type(p, '$.ingredients') = 'ARRAY'
  UNION ALL
  SELECT product_id, depth + 1, node->>'id', unnest(json_extract(node, '$.ingredients[*]'))
  FROM tree WHERE json_type(node, '$.ingredients') = 'ARRAY'
)
SELECT product_id, depth, parent_id, node->>'id' AS ingredient_id, node->>'text' AS ingredient_name
FROM tree
