-- The newest row of each order line.
SELECT * EXCLUDE (delivered, is_current) FROM typed_order_items WHERE is_current
