-- The latest count of each store and product.
SELECT
    store_id, product_id, snapshot_date, inventory_id, quantity_on_hand, quantity_reserved, quantity_available,
    (quantity_available > 0) IS TRUE AS is_available
FROM stock_counts
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY store_id, product_id)
