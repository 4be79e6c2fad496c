-- The stores and products with several stock rows on one date.
SELECT
    store_id, product_id, snapshot_date, count(*) AS row_count, count(DISTINCT inventory_id) AS id_count,
    count(DISTINCT (quantity_on_hand, quantity_reserved)) > 1 AS is_conflict,
    first(inventory_id ORDER BY age) AS newest_inventory_id
FROM typed_inventory
WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
