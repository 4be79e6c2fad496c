-- The rows of each table in a snapshot.
SELECT 'snapshot_brands' AS relation, count(DISTINCT brand_id) AS row_count FROM raw_brands
UNION ALL SELECT 'snapshot_stores', count(DISTINCT store_id) FROM raw_stores
UNION ALL SELECT 'snapshot_products', count(DISTINCT product_id) FROM raw_products
UNION ALL SELECT 'snapshot_customers', count(DISTINCT customer_id) FROM raw_customers
UNION ALL SELECT 'snapshot_orders', count(DISTINCT order_id) FROM raw_orders
UNION ALL SELECT 'snapshot_order_items', count(DISTINCT order_item_id) FROM raw_order_items
UNION ALL SELECT 'snapshot_returns', count(DISTINCT return_id) FROM raw_returns
UNION ALL SELECT 'snapshot_daily_tiers', count(DISTINCT (customer_id, loaded_at::DATE))
    FROM raw_customers WHERE customer_id IS NOT NULL
UNION ALL SELECT 'snapshot_returned_lines', count(*) FROM current_lines SEMI JOIN raw_returns USING (order_item_id)
UNION ALL SELECT 'snapshot_stock_counts', count(*) FROM stock_counts
UNION ALL SELECT 'snapshot_sold_lines', count(*) FROM sold_lines
UNION ALL SELECT 'snapshot_sold_orders', count(DISTINCT order_id) FROM sold_lines
