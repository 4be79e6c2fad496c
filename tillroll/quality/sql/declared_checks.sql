-- The 126 checks. Per relation: the not_null, unique, relationships, accepted_values and non_negative columns.
WITH lists (relation, column_lists) AS (VALUES
    ('raw_brands', ['brand_id brand_code brand_name', 'brand_id brand_code']),
    ('raw_stores', ['store_id store_name brand_id store_type', 'store_id', 'brand_id', 'store_type']),
    ('raw_products', ['product_id brand_id sku category', 'product_id sku', 'brand_id', 'category']),
    ('raw_customers', ['customer_id brand_id email loyalty_tier', 'customer_id', 'brand_id', 'loyalty_tier']),
    ('raw_orders', [
        'order_id customer_id store_id channel order_date order_status', 'order_id', 'customer_id store_id',
        'channel order_status'
    ]),
    ('raw_order_items', ['order_item_id order_id product_id', 'order_item_id', 'order_id product_id']),
    ('raw_returns', [
        'return_id order_id order_item_id product_id return_reason', 'return_id', 'order_id order_item_id product_id',
        'return_reason'
    ]),
    ('raw_inventory', ['inventory_id store_id product_id', 'inventory_id', 'store_id product_id']),
    ('stg_brands', ['brand_id', 'brand_id']),
    ('stg_stores', ['store_id brand_id', 'store_id', 'brand_id', 'store_type']),
    ('stg_products', ['product_id sku', 'product_id sku', 'brand_id', NULL, 'unit_price unit_cost']),
    ('stg_customers', ['customer_id', 'customer_id', 'brand_id', 'loyalty_tier']),
    ('stg_orders', ['order_id', 'order_id', 'customer_id store_id', 'channel order_status']),
    ('stg_order_items', ['order_item_id net_amount', 'order_item_id', 'order_id product_id', NULL, 'net_amount']),
    ('stg_returns', ['return_id return_amount', 'return_id', 'order_item_id', NULL, 'return_amount']),
    ('stg_inventory', [
        'inventory_id quantity_available', 'inventory_id', 'store_id product_id', NULL, 'quantity_available'
    ]),
    ('fct_daily_sales', [
        'daily_sales_key order_date net_sales', 'daily_sales_key', NULL, 'channel', 'gross_sales net_sales'
    ]),
    ('fct_store_performance', ['store_id', 'store_id', 'store_id', NULL, 'net_sales avg_order_value']),
    ('fct_inventory_availability', [
        'inventory_id quantity_available', 'inventory_id', 'store_id product_id', NULL, 'quantity_available'
    ]),
    ('fct_return_rates', [
        'product_id', 'product_id', 'brand_id', NULL, 'units_sold units_returned return_amount return_rate'
    ])
),
named AS (
    SELECT
        relation, unnest(column_lists) AS column_list,
        unnest(['not_null', 'unique', 'relationships', 'accepted_values', 'non_negative']) AS check_name
    FROM lists
),
checks AS (SELECT relation, unnest(string_split(column_list, ' ')) AS column_name, check_name FROM named)
SELECT
    relation, column_name, check_name,
    if(check_name = 'relationships', if(relation LIKE 'raw%', 'raw_', 'stg_') || source_name, NULL) AS parent_relation
FROM checks LEFT JOIN source_ids USING (column_name)
