-- Every raw product row typed, with the row as delivered and whether it is its id's newest.
SELECT
    product_id, brand_id, sku, product_name, category,
    CASE WHEN regexp_full_match(r.unit_price, ' *[+-]?[0-9]+([.][0-9]+)? *')
         THEN try_cast(try_cast(trim(r.unit_price, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS unit_price,
    CASE WHEN regexp_full_match(r.unit_cost, ' *[+-]?[0-9]+([.][0-9]+)? *')
         THEN try_cast(try_cast(trim(r.unit_cost, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS unit_cost,
    r AS delivered,
    product_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY product_id
        ORDER BY loaded_at DESC, brand_id DESC, sku DESC, product_name DESC, category DESC,
            r.unit_price DESC, r.unit_cost DESC
    ) AS is_current
FROM raw_products AS r
