-- What was sold between each two counts.
WITH periods AS (
    SELECT
        store_id, product_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date,
        lag(quantity_on_hand) OVER w AS opening_units, quantity_on_hand AS closing_units
    FROM stock_counts WHERE quantity_on_hand IS NOT NULL
    WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date)
),
sold AS (
    SELECT *, (
        SELECT coalesce(sum(quantity), 0) FROM sold_lines
        WHERE store_id = p.store_id AND product_id = p.product_id
            AND order_date > p.previous_date AND order_date <= p.snapshot_date
    )::BIGINT AS units_sold
    FROM periods AS p WHERE previous_date IS NOT NULL
)
SELECT
    *, closing_units - opening_units + units_sold AS implied_receipts,
    if(units_sold + closing_units > 0, units_sold / (units_sold + closing_units), NULL) AS sell_through_rate
FROM sold
