SELECT allergen_name FROM allergens_reference
