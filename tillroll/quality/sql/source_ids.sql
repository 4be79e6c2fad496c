-- Each source with its id column.
SELECT * FROM (VALUES
    ('brands', 'brand_id'), ('stores', 'store_id'), ('products', 'product_id'), ('customers', 'customer_id'),
    ('orders', 'order_id'), ('order_items', 'order_item_id'), ('returns', 'return_id'), ('inventory', 'inventory_id')
) AS ids (source_name, column_name)
