SELECT * FROM ingredients_reference
