-- Each sold order's distinct products.
SELECT DISTINCT order_id, product_id FROM sold_lines WHERE product_id IS NOT NULL
