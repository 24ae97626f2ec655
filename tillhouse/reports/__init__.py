"""Reports on sales, products, payments and customers."""
