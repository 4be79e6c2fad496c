-- The newest row of each product.
SELECT * EXCLUDE (delivered, is_current) FROM typed_products WHERE is_current
