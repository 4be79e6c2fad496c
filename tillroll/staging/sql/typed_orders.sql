-- Every raw order row typed, with the row as delivered and whether it is its id's newest.
SELECT
    order_id, customer_id, store_id, channel,
    CASE WHEN regexp_full_match(r.order_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(r.order_date, ' ') >= '0001'
         THEN try_cast(trim(r.order_date, ' ') AS DATE) END AS order_date,
    order_status,
    r AS delivered,
    order_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_at DESC, customer_id DESC, store_id DESC, channel DESC, r.order_date DESC, order_status DESC
    ) AS is_current
FROM raw_orders AS r
