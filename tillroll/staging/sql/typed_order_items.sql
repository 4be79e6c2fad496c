-- Every raw line typed, with its amounts, the row as delivered and whether it is its id's newest.
WITH lines AS (SELECT
    order_item_id, order_id, product_id,
    CASE WHEN regexp_full_match(r.quantity, ' *[+-]?[0-9]{1,18} *')
         THEN try_cast(trim(r.quantity, ' ') AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(r.unit_price, ' *[+-]?[0-9]+([.][0-9]+)? *')
         THEN try_cast(try_cast(trim(r.unit_price, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS unit_price,
    CASE WHEN regexp_full_match(r.discount_amount, ' *[+-]?[0-9]+([.][0-9]+)? *')
         THEN try_cast(try_cast(trim(r.discount_amount, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2))
    END AS discount_amount,
    r AS delivered,
    order_item_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY order_item_id
        ORDER BY loaded_at DESC, order_id DESC, product_id DESC, r.quantity DESC, r.unit_price DESC,
            r.discount_amount DESC
    ) AS is_current
FROM raw_order_items AS r)
SELECT
    *,
    CAST(quantity * CAST(unit_price AS DECIMAL(19, 2)) AS DECIMAL(31, 2)) AS gross_amount,
    CAST(gross_amount - discount_amount AS DECIMAL(32, 2)) AS net_amount
FROM lines
