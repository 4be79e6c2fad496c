-- Every raw brand row, with the row as delivered and whether it is its id's newest.
SELECT
    brand_id, brand_code, brand_name,
    r AS delivered,
    brand_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY brand_id ORDER BY loaded_at DESC, brand_code DESC, brand_name DESC
    ) AS is_current
FROM raw_brands AS r
