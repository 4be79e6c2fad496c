-- The returns that contradict their line.
WITH judged AS (
    SELECT
        return_id, unnest(['wrong_order', 'wrong_product', 'before_order', 'cancelled_order']) AS rule,
        order_item_id, return_amount,
        unnest([
            r.order_id IS DISTINCT FROM l.order_id, r.product_id IS DISTINCT FROM l.product_id,
            return_date < order_date, order_status = 'cancelled'
        ]) AS is_broken
    FROM current_returns AS r
    JOIN current_lines AS l USING (order_item_id)
    LEFT JOIN current_orders AS o ON o.order_id = l.order_id
)
SELECT * EXCLUDE (is_broken) FROM judged WHERE is_broken
