-- Every stock row with its store, the store's brand and its product.
SELECT
    inventory_id, snapshot_date, store_id, store_name, store_type, b.brand_id, brand_name,
    product_id, sku, product_name, category, quantity_on_hand, quantity_reserved, quantity_available,
    (quantity_available > 0) IS TRUE AS is_available
FROM stg_inventory
JOIN stg_stores USING (store_id)
JOIN stg_brands AS b USING (brand_id)
JOIN stg_products USING (product_id)
