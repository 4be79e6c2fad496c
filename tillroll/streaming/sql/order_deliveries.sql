-- Each order's newest version, with its first arrival and how often it was delivered.
SELECT
    order_id, customer_id, store_id, channel, order_date, order_status, delivered.loaded_at AS loaded_at,
    min(delivered.loaded_at) OVER w AS first_loaded_at, count(*) OVER w AS delivery_count
FROM typed_orders
WINDOW w AS (PARTITION BY order_id)
QUALIFY is_current
