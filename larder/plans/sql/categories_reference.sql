SELECT * FROM categories_reference
