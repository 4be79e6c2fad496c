-- Every sold line with the last count of the two weeks before it.
SELECT
    order_item_id, l.store_id, l.product_id, order_date, quantity, snapshot_date, quantity_available,
    quantity > quantity_available AS above_stock
FROM sold_lines AS l
LEFT JOIN stock_counts AS c
    ON c.store_id = l.store_id AND c.product_id = l.product_id
    AND snapshot_date < order_date AND snapshot_date >= order_date - 14
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY snapshot_date DESC) = 1
