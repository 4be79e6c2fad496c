-- Every cell of the raw tables as text, with the id of its row.
WITH rows AS (
    SELECT 'raw_brands' AS relation, brand_id AS row_id, to_json(r) AS cells FROM raw_brands AS r
    UNION ALL SELECT 'raw_stores', store_id, to_json(r) FROM raw_stores AS r
    UNION ALL SELECT 'raw_products', product_id, to_json(r) FROM raw_products AS r
    UNION ALL SELECT 'raw_customers', customer_id, to_json(r) FROM raw_customers AS r
    UNION ALL SELECT 'raw_orders', order_id, to_json(r) FROM raw_orders AS r
    UNION ALL SELECT 'raw_order_items', order_item_id, to_json(r) FROM raw_order_items AS r
    UNION ALL SELECT 'raw_returns', return_id, to_json(r) FROM raw_returns AS r
    UNION ALL SELECT 'raw_inventory', inventory_id, to_json(r) FROM raw_inventory AS r
),
cells AS (SELECT relation, row_id, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS value FROM rows)
SELECT * FROM cells WHERE column_name <> 'loaded_at'
