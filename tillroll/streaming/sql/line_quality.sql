-- The faults among each day's delivered lines.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY delivered.loaded_at) AS arrival
    FROM typed_order_items
)
SELECT
    delivered.loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (order_item_id IS NULL) AS missing_id_count,
    count(order_item_id) FILTER (arrival > 1) AS repeat_count,
    count(*) FILTER (
        delivered.quantity IS NOT NULL AND quantity IS NULL OR delivered.unit_price IS NOT NULL AND unit_price IS NULL
        OR delivered.discount_amount IS NOT NULL AND discount_amount IS NULL
    ) AS unreadable_count,
    count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL))
        AS unknown_product_count,
    count(*) FILTER (net_amount < 0) AS negative_net_count
FROM lines
GROUP BY 1
