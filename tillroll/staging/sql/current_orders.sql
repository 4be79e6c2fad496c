-- The newest row of each order.
SELECT * EXCLUDE (delivered, is_current) FROM typed_orders WHERE is_current
