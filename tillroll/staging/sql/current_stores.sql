-- The newest row of each store.
SELECT * EXCLUDE (delivered, is_current) FROM typed_stores WHERE is_current
