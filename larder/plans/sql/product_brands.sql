SELECT * FROM product_brands
