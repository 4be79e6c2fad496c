-- The lines without a header that arrived within 24 hours of them.
SELECT order_item_id, order_id, loaded_at
FROM raw_order_items AS l
WHERE NOT EXISTS (
    SELECT 1 FROM raw_orders AS o
    WHERE o.order_id = l.order_id
        AND o.loaded_at BETWEEN l.loaded_at - INTERVAL 24 HOUR AND l.loaded_at + INTERVAL 24 HOUR
)
