SELECT * FROM nutrients_reference
