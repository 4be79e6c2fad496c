-- Every delivered record with its status and, if it loads, its fields in table order.
WITH layouts (source_name, column_list) AS (VALUES
    ('brands', 'brand_id brand_code brand_name'),
    ('stores', 'store_id store_name brand_id store_type city province country opened_date'),
    ('products', 'product_id brand_id sku product_name category unit_price unit_cost'),
    ('customers', 'customer_id brand_id first_name last_name email city province loyalty_tier signup_date'),
    ('orders', 'order_id customer_id store_id channel order_date order_status'),
    ('order_items', 'order_item_id order_id product_id quantity unit_price discount_amount'),
    ('returns',
        'return_id order_id order_item_id product_id return_date quantity_returned return_amount return_reason'),
    ('inventory', 'inventory_id store_id product_id quantity_on_hand quantity_reserved snapshot_date')
),
cleaned AS (
    SELECT
        *,
        regexp_replace(if(line_no = 1 AND line_text[1] = chr(65279), line_text[2:], line_text), '\r$', '') AS text
    FROM landed_lines
),
split AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            if(starts_with(field, '"'), replace(field[2:-3], '""', '"'), field[:-2])
            FOR field IN regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),')
        ] END AS parts
    FROM cleaned
),
bound AS (
    SELECT
        line.*, header.parts AS names, string_split(column_list, ' ') AS expected,
        [line.parts[list_position(header.parts, name)] FOR name IN string_split(column_list, ' ')] AS ordered
    FROM split AS line
    LEFT JOIN split AS header ON header.file_name = line.file_name AND header.line_no = 1
    LEFT JOIN layouts ON layouts.source_name = line.source_name
    WHERE line.line_no <> 1 AND line.text <> ''
)
SELECT
    file_name, line_no, source_name, loaded_at,
    CASE
        WHEN expected IS NULL OR names IS NULL
            OR list_sort([name FOR name IN names IF list_contains(expected, name)]) <> list_sort(expected)
            THEN 'bad_header'
        WHEN parts IS NULL OR len(parts) <> len(names) THEN 'malformed'
        WHEN list_bool_or([
            ends_with(expected[i], '_id') AND NOT regexp_full_match(ordered[i], '( *[+-]?[0-9]{1,18} *)?')
            FOR i IN generate_series(1, len(expected))
        ]) THEN 'bad_id'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', ordered, NULL) AS fields
FROM bound
