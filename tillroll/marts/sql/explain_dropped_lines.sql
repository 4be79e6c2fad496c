-- What the joins of the sales marts do to each raw line.
WITH sales AS (SELECT * FROM stg_orders WHERE order_status <> 'cancelled'),
followed AS (
    SELECT
        net_amount,
        (SELECT count(*) FROM stg_orders WHERE order_id = l.order_id) AS headers,
        (SELECT count(*) FROM sales WHERE order_id = l.order_id) AS sold,
        (SELECT count(*) FROM sales JOIN stg_stores USING (store_id) WHERE order_id = l.order_id) AS placed,
        (
            SELECT count(*) FROM sales JOIN stg_stores USING (store_id) JOIN stg_brands USING (brand_id)
            WHERE order_id = l.order_id
        ) AS joined
    FROM stg_order_items AS l
)
SELECT
    CASE
        WHEN headers = 0 THEN 'no_order' WHEN sold = 0 THEN 'not_a_sale' WHEN placed = 0 THEN 'no_store'
        WHEN joined = 0 THEN 'no_brand' WHEN joined = 1 THEN 'counted' ELSE 'multiplied'
    END AS fate,
    count(*) AS line_count, coalesce(sum(net_amount), 0) AS line_net,
    sum(joined)::BIGINT AS joined_count, coalesce(sum(net_amount * joined), 0) AS joined_net
FROM followed
GROUP BY ALL
