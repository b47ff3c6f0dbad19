SELECT product_id, count(*)::INTEGER AS loads,
       count(DISTINCT product_name)::INTEGER AS distinct_names
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
