SELECT * FROM product_ingredients
