SELECT 0 AS position, 'All' AS category_name
UNION ALL
SELECT (row_number() OVER (ORDER BY category_name))::INTEGER, category_name
FROM (SELECT DISTINCT category_name FROM categories_reference
      WHERE products > 4000 AND category_name IS NOT NULL)
