-- Every raw return typed, with the row as delivered and whether it is its id's newest.
SELECT
    return_id, order_id, order_item_id, product_id,
    CASE WHEN regexp_full_match(r.return_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(r.return_date, ' ') >= '0001'
         THEN try_cast(trim(r.return_date, ' ') AS DATE) END AS return_date,
    CASE WHEN regexp_full_match(r.quantity_returned, ' *[+-]?[0-9]{1,18} *')
         THEN try_cast(trim(r.quantity_returned, ' ') AS BIGINT) END AS quantity_returned,
    CASE WHEN regexp_full_match(r.return_amount, ' *[+-]?[0-9]+([.][0-9]+)? *')
         THEN try_cast(try_cast(trim(r.return_amount, ' ') AS DECIMAL(38, 2)) AS DECIMAL(10, 2)) END AS return_amount,
    return_reason,
    r AS delivered,
    return_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY return_id
        ORDER BY loaded_at DESC, order_id DESC, order_item_id DESC, product_id DESC, r.return_date DESC,
            r.quantity_returned DESC, r.return_amount DESC, return_reason DESC
    ) AS is_current
FROM raw_returns AS r
