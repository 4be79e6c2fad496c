-- Each coded column with each value that it may hold.
SELECT column_name, unnest(allowed) AS value FROM (VALUES
    ('store_type', ['physical', 'online']),
    ('category', ['Tops', 'Bottoms', 'Dresses', 'Outerwear', 'Accessories']),
    ('loyalty_tier', ['none', 'silver', 'gold']),
    ('channel', ['store', 'ecommerce', 'mobile']),
    ('order_status', ['completed', 'cancelled', 'returned']),
    ('return_reason', ['size', 'defect', 'changed_mind', 'other'])
) AS lists (column_name, allowed)
