SELECT * FROM allergens_reference
