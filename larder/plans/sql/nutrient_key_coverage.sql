SELECT nutrient_name, count(*) AS rows, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE nutrient_value IS NULL) AS null_rows,
       count(*) FILTER (WHERE regexp_full_match(nutrient_value, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS numeric_rows
FROM product_nutrients GROUP BY nutrient_name
