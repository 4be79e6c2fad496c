-- The delivered values that staging turns into null.
WITH cells (table_name, row_id, column_name, target_type, bad_value, is_null) AS (
    SELECT 'raw_stores', store_id, 'opened_date', 'date', delivered.opened_date, opened_date IS NULL FROM typed_stores
    UNION ALL SELECT 'raw_products', product_id, 'unit_price', 'money', delivered.unit_price, unit_price IS NULL
        FROM typed_products
    UNION ALL SELECT 'raw_products', product_id, 'unit_cost', 'money', delivered.unit_cost, unit_cost IS NULL
        FROM typed_products
    UNION ALL SELECT 'raw_customers', customer_id, 'signup_date', 'date', delivered.signup_date, signup_date IS NULL
        FROM typed_customers
    UNION ALL SELECT 'raw_orders', order_id, 'order_date', 'date', delivered.order_date, order_date IS NULL
        FROM typed_orders
    UNION ALL SELECT 'raw_order_items', order_item_id, 'quantity', 'whole', delivered.quantity, quantity IS NULL
        FROM typed_order_items
    UNION ALL SELECT 'raw_order_items', order_item_id, 'unit_price', 'money', delivered.unit_price, unit_price IS NULL
        FROM typed_order_items
    UNION ALL SELECT 'raw_order_items', order_item_id, 'discount_amount', 'money', delivered.discount_amount,
        discount_amount IS NULL FROM typed_order_items
    UNION ALL SELECT 'raw_returns', return_id, 'return_date', 'date', delivered.return_date, return_date IS NULL
        FROM typed_returns
    UNION ALL SELECT 'raw_returns', return_id, 'quantity_returned', 'whole', delivered.quantity_returned,
        quantity_returned IS NULL FROM typed_returns
    UNION ALL SELECT 'raw_returns', return_id, 'return_amount', 'money', delivered.return_amount,
        return_amount IS NULL FROM typed_returns
    UNION ALL SELECT 'raw_inventory', inventory_id, 'quantity_on_hand', 'whole', delivered.quantity_on_hand,
        quantity_on_hand IS NULL FROM typed_inventory
    UNION ALL SELECT 'raw_inventory', inventory_id, 'quantity_reserved', 'whole', delivered.quantity_reserved,
        quantity_reserved IS NULL FROM typed_inventory
    UNION ALL SELECT 'raw_inventory', inventory_id, 'snapshot_date', 'date', delivered.snapshot_date,
        snapshot_date IS NULL FROM typed_inventory
)
SELECT * EXCLUDE (is_null) FROM cells WHERE is_null AND bad_value IS NOT NULL
