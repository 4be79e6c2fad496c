-- Sales per store. The average is rounded in whole cents, since a division would go through floats.
SELECT
    store_id, store_name, store_type, brand_id, brand_name,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS unit_count,
    sum(gross_amount) AS gross_sales, sum(net_amount) AS net_sales,
    CAST(sign(net_sales) * (((200 * abs(net_sales))::HUGEINT + order_count) // (2 * order_count)) AS DECIMAL(35, 0))
        * 0.01 AS avg_order_value
FROM counted_lines
GROUP BY 1, 2, 3, 4, 5
