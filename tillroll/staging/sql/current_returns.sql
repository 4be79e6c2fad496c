-- The newest row of each return.
SELECT * EXCLUDE (delivered, is_current) FROM typed_returns WHERE is_current
