-- The current orders after all delivered order lines have been applied.
WITH changes AS (
    SELECT
        nullif(fields[1], '')::BIGINT AS order_id, nullif(fields[2], '')::BIGINT AS customer_id,
        nullif(fields[3], '')::BIGINT AS store_id, nullif(fields[4], '') AS channel,
        CASE WHEN regexp_full_match(fields[5], ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(fields[5], ' ') >= '0001'
             THEN try_cast(trim(fields[5], ' ') AS DATE) END AS order_date,
        nullif(fields[6], '') AS order_status, file_name AS source_file, line_no, loaded_at
    FROM judged_lines WHERE source_name = 'orders' AND status = 'loaded'
),
versions AS (
    SELECT * FROM changes
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivered, is_current), delivered.loaded_at AS loaded_at FROM typed_orders WHERE is_current
)
SELECT order_id, customer_id, store_id, channel, order_date, order_status, source_file
FROM versions
QUALIFY order_id IS NOT NULL
    AND row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, source_file DESC, line_no DESC) = 1
