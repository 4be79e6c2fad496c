-- Every raw stock row typed, with the row as delivered and its place among all rows, newest first.
WITH stock AS (SELECT
    inventory_id, store_id, product_id,
    CASE WHEN regexp_full_match(r.quantity_on_hand, ' *[+-]?[0-9]{1,18} *')
         THEN try_cast(trim(r.quantity_on_hand, ' ') AS BIGINT) END AS quantity_on_hand,
    CASE WHEN regexp_full_match(r.quantity_reserved, ' *[+-]?[0-9]{1,18} *')
         THEN try_cast(trim(r.quantity_reserved, ' ') AS BIGINT) END AS quantity_reserved,
    CASE WHEN regexp_full_match(r.snapshot_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND trim(r.snapshot_date, ' ') >= '0001'
         THEN try_cast(trim(r.snapshot_date, ' ') AS DATE) END AS snapshot_date,
    r AS delivered,
    row_number() OVER (
        ORDER BY loaded_at DESC, inventory_id DESC, store_id DESC, product_id DESC, r.quantity_on_hand DESC,
            r.quantity_reserved DESC, r.snapshot_date DESC
    ) AS age
FROM raw_inventory AS r)
SELECT
    *,
    quantity_on_hand - quantity_reserved AS quantity_available,
    inventory_id IS NOT NULL AND age = min(age) OVER (PARTITION BY inventory_id) AS is_current
FROM stock
