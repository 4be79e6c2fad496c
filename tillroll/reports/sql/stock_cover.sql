-- The days for which each store's latest stock of a product lasts.
WITH latest AS (
    SELECT
        store_id, product_id, snapshot_date, quantity_available,
        (
            SELECT coalesce(sum(quantity), 0) FROM sold_lines
            WHERE store_id = c.store_id AND product_id = c.product_id
                AND c.snapshot_date - order_date BETWEEN 0 AND 27
        )::BIGINT AS units_28d
    FROM stock_position AS c
),
judged AS (
    SELECT *, CASE
        WHEN quantity_available IS NULL OR quantity_available <= 0 THEN 'out' WHEN units_28d <= 0 THEN 'idle'
        WHEN 28 * quantity_available::HUGEINT < 14 * units_28d::HUGEINT THEN 'low' ELSE 'ok'
    END AS stock_state
    FROM latest
)
SELECT
    * EXCLUDE (stock_state),
    if(stock_state IN ('low', 'ok'), 28 * quantity_available::DOUBLE / units_28d, NULL) AS days_of_cover, stock_state
FROM judged
