-- The newest stock row per store, product and date.
SELECT * EXCLUDE (delivered, age, is_current)
FROM typed_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, snapshot_date ORDER BY age) = 1
