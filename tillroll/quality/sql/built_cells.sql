-- Every cell of the staging views and marts as text, with the key of its row.
WITH rows AS (
    SELECT 'stg_brands' AS relation, to_json(r) AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_brands) AS r
    UNION ALL SELECT 'stg_stores', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_stores) AS r
    UNION ALL SELECT 'stg_products', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products) AS r
    UNION ALL SELECT 'stg_customers', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers) AS r
    UNION ALL SELECT 'stg_orders', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) AS r
    UNION ALL SELECT 'stg_order_items', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items) AS r
    UNION ALL SELECT 'stg_returns', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_returns) AS r
    UNION ALL SELECT 'stg_inventory', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_inventory) AS r
    UNION ALL SELECT 'fct_daily_sales', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_daily_sales) AS r
    UNION ALL SELECT 'fct_store_performance', to_json(r)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_store_performance) AS r
    UNION ALL SELECT 'fct_inventory_availability', to_json(r)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_inventory_availability) AS r
    UNION ALL SELECT 'fct_return_rates', to_json(r) FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_return_rates) AS r
)
SELECT
    relation, unnest(json_keys(cells)) AS column_name, unnest(cells ->> '$.*') AS value,
    if(relation = 'fct_daily_sales',
       concat(cells ->> 'order_date', '|', cells ->> 'brand_id', '|', cells ->> 'channel'),
       (cells ->> '$.*')[1]) AS row_key
FROM rows
