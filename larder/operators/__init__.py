"""DataFrame operators: parsing, normalising, aggregating and reporting."""
