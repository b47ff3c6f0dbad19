SELECT count(DISTINCT product_id) AS products, count(*) AS product_rows FROM products
