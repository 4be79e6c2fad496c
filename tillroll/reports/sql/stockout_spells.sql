-- The runs of counts without stock. The counts of one run share the count that ends it.
WITH outs AS (
    SELECT store_id, product_id, snapshot_date, (
        SELECT min(snapshot_date) FROM stock_counts
        WHERE store_id = c.store_id AND product_id = c.product_id AND snapshot_date > c.snapshot_date
            AND quantity_available > 0
    ) AS recovered_date
    FROM stock_counts AS c WHERE quantity_available IS NULL OR quantity_available <= 0
)
SELECT
    store_id, product_id, min(snapshot_date) AS first_out_date, max(snapshot_date) AS last_out_date,
    count(*) AS out_counts, recovered_date, recovered_date - first_out_date AS days_out
FROM outs
GROUP BY store_id, product_id, recovered_date
