SELECT * FROM brands_reference
