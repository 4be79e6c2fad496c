-- Every raw store row typed, with the row as delivered and whether it is its id's newest.
SELECT
    store_id, store_name, brand_id, store_type, city, province, country,
    CASE WHEN regexp_full_match(r.opened_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(r.opened_date, ' ') >= '0001'
         THEN try_cast(trim(r.opened_date, ' ') AS DATE) END AS opened_date,
    r AS delivered,
    store_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY store_id
        ORDER BY loaded_at DESC, store_name DESC, brand_id DESC, store_type DESC, city DESC, province DESC,
            country DESC, r.opened_date DESC
    ) AS is_current
FROM raw_stores AS r
