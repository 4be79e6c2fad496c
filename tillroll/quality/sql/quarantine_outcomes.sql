-- Every raw row's id with its outcome.
WITH brands AS (
    SELECT brand_id AS id, CASE
        WHEN brand_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN brand_id IS NULL OR brand_code IS NULL OR brand_name IS NULL THEN 'missing'
        WHEN brand_id > min(brand_id) FILTER (is_current) OVER (PARTITION BY brand_code) THEN 'duplicate'
        ELSE 'accepted' END AS outcome
    FROM typed_brands
),
stores AS (
    SELECT store_id AS id, CASE
        WHEN store_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.opened_date IS NOT NULL AND opened_date IS NULL THEN 'unreadable'
        WHEN store_id IS NULL OR store_name IS NULL OR brand_id IS NULL OR store_type IS NULL THEN 'missing'
        WHEN store_type NOT IN ('physical', 'online') THEN 'domain'
        WHEN brand_id NOT IN (SELECT id FROM brands WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_stores
),
products AS (
    SELECT product_id AS id, CASE
        WHEN product_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.unit_price IS NOT NULL AND unit_price IS NULL
            OR delivered.unit_cost IS NOT NULL AND unit_cost IS NULL THEN 'unreadable'
        WHEN product_id IS NULL OR brand_id IS NULL OR sku IS NULL OR category IS NULL THEN 'missing'
        WHEN category NOT IN ('Tops', 'Bottoms', 'Dresses', 'Outerwear', 'Accessories') THEN 'domain'
        WHEN least(unit_price, unit_cost) < 0 THEN 'negative'
        WHEN product_id > min(product_id) FILTER (is_current) OVER (PARTITION BY sku) THEN 'duplicate'
        WHEN brand_id NOT IN (SELECT id FROM brands WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_products
),
customers AS (
    SELECT customer_id AS id, CASE
        WHEN customer_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.signup_date IS NOT NULL AND signup_date IS NULL THEN 'unreadable'
        WHEN customer_id IS NULL OR brand_id IS NULL OR email IS NULL OR loyalty_tier IS NULL THEN 'missing'
        WHEN loyalty_tier NOT IN ('none', 'silver', 'gold') THEN 'domain'
        WHEN brand_id NOT IN (SELECT id FROM brands WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_customers
),
headers AS (
    SELECT order_id AS id, CASE
        WHEN order_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.order_date IS NOT NULL AND order_date IS NULL THEN 'unreadable'
        WHEN order_id IS NULL OR customer_id IS NULL OR store_id IS NULL OR channel IS NULL OR order_date IS NULL
            OR order_status IS NULL THEN 'missing'
        WHEN channel NOT IN ('store', 'ecommerce', 'mobile')
            OR order_status NOT IN ('completed', 'cancelled', 'returned') THEN 'domain'
        WHEN customer_id NOT IN (SELECT id FROM customers WHERE outcome = 'accepted')
            OR store_id NOT IN (SELECT id FROM stores WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_orders
),
lines AS (
    SELECT order_item_id AS id, CASE
        WHEN order_item_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.quantity IS NOT NULL AND quantity IS NULL
            OR delivered.unit_price IS NOT NULL AND unit_price IS NULL
            OR delivered.discount_amount IS NOT NULL AND discount_amount IS NULL THEN 'unreadable'
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR net_amount IS NULL THEN 'missing'
        WHEN quantity < 0 OR unit_price < 0 OR discount_amount < 0 OR net_amount < 0 THEN 'negative'
        WHEN order_id NOT IN (SELECT id FROM headers WHERE outcome = 'accepted')
            OR product_id NOT IN (SELECT id FROM products WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_order_items
),
refunds AS (
    SELECT return_id AS id, CASE
        WHEN return_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.return_date IS NOT NULL AND return_date IS NULL
            OR delivered.quantity_returned IS NOT NULL AND quantity_returned IS NULL
            OR delivered.return_amount IS NOT NULL AND return_amount IS NULL THEN 'unreadable'
        WHEN return_id IS NULL OR order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL
            OR return_amount IS NULL OR return_reason IS NULL THEN 'missing'
        WHEN return_reason NOT IN ('size', 'defect', 'changed_mind', 'other') THEN 'domain'
        WHEN quantity_returned < 0 OR return_amount < 0 THEN 'negative'
        WHEN order_id NOT IN (SELECT id FROM headers WHERE outcome = 'accepted')
            OR order_item_id NOT IN (SELECT id FROM lines WHERE outcome = 'accepted')
            OR product_id NOT IN (SELECT id FROM products WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_returns
),
stock AS (
    SELECT inventory_id AS id, CASE
        WHEN inventory_id IS NOT NULL AND NOT is_current THEN 'superseded'
        WHEN delivered.quantity_on_hand IS NOT NULL AND quantity_on_hand IS NULL
            OR delivered.quantity_reserved IS NOT NULL AND quantity_reserved IS NULL
            OR delivered.snapshot_date IS NOT NULL AND snapshot_date IS NULL THEN 'unreadable'
        WHEN inventory_id IS NULL OR store_id IS NULL OR product_id IS NULL OR quantity_available IS NULL THEN 'missing'
        WHEN least(quantity_on_hand, quantity_reserved, quantity_available) < 0 THEN 'negative'
        WHEN store_id NOT IN (SELECT id FROM stores WHERE outcome = 'accepted')
            OR product_id NOT IN (SELECT id FROM products WHERE outcome = 'accepted') THEN 'orphan'
        ELSE 'accepted' END AS outcome
    FROM typed_inventory
)
SELECT 'raw_brands' AS table_name, * FROM brands
UNION ALL SELECT 'raw_stores', * FROM stores
UNION ALL SELECT 'raw_products', * FROM products
UNION ALL SELECT 'raw_customers', * FROM customers
UNION ALL SELECT 'raw_orders', * FROM headers
UNION ALL SELECT 'raw_order_items', * FROM lines
UNION ALL SELECT 'raw_returns', * FROM refunds
UNION ALL SELECT 'raw_inventory', * FROM stock
