-- Daily sales over current rows now, against what had been loaded before December 2025.
WITH old_orders AS (
    SELECT * FROM typed_orders WHERE delivered.loaded_at < '2025-12-01'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY delivered.loaded_at DESC, customer_id DESC, store_id DESC, channel DESC, delivered.order_date DESC,
            order_status DESC
    )
),
old_lines AS (
    SELECT * FROM typed_order_items WHERE delivered.loaded_at < '2025-12-01' AND order_item_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY delivered.loaded_at DESC, order_id DESC, product_id DESC, delivered.quantity DESC,
            delivered.unit_price DESC, delivered.discount_amount DESC
    )
),
released AS (
    SELECT
        order_date, brand_id, channel, count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS unit_count,
        sum(gross_amount) AS gross_sales, sum(discount_amount) AS total_discount, sum(net_amount) AS net_sales
    FROM old_lines JOIN old_orders USING (order_id) JOIN current_stores USING (store_id)
    WHERE order_status <> 'cancelled' AND brand_id IN (SELECT brand_id FROM raw_brands)
    GROUP BY ALL
)
SELECT
    coalesce(o.order_date, n.order_date) AS order_date, coalesce(o.brand_id, n.brand_id) AS brand_id,
    coalesce(o.channel, n.channel) AS channel,
    CASE WHEN o.brand_id IS NULL THEN 'added' WHEN n.brand_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.order_count AS old_order_count, n.order_count AS new_order_count,
    o.unit_count AS old_unit_count, n.unit_count AS new_unit_count,
    o.net_sales AS old_net_sales, n.net_sales AS new_net_sales
FROM released AS o
FULL JOIN current_daily_sales AS n
    ON o.brand_id = n.brand_id
    AND o.order_date IS NOT DISTINCT FROM n.order_date AND o.channel IS NOT DISTINCT FROM n.channel
WHERE (o.order_count, o.unit_count, o.gross_sales, o.total_discount, o.net_sales)
    IS DISTINCT FROM (n.order_count, n.unit_count, n.gross_sales, n.total_discount, n.net_sales)
