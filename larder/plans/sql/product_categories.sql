SELECT * FROM product_categories
