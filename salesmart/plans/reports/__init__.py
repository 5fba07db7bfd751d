"""Reports on sales, customers, products, shipping and staff, built from the staged tables."""
