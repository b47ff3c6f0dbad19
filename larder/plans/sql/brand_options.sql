SELECT 0 AS position, 'All' AS brand_name
UNION ALL
SELECT (row_number() OVER (ORDER BY brand_name))::INTEGER, brand_name
FROM (SELECT DISTINCT brand_name FROM brands_reference WHERE products > 500 AND brand_name IS NOT NULL)
