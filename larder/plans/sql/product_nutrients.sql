SELECT * FROM product_nutrients
