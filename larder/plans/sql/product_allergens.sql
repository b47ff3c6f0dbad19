SELECT * FROM product_allergens
