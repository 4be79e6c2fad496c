-- Sales and returns per product. The rate is rounded in whole numbers, since a division would go through floats.
WITH sales AS (SELECT * FROM stg_order_items JOIN stg_orders USING (order_id) WHERE order_status <> 'cancelled'),
figures AS (
    SELECT
        product_id, sku, product_name, category, brand_id, brand_name,
        (SELECT coalesce(sum(quantity), 0) FROM sales WHERE product_id = p.product_id)::BIGINT AS units_sold,
        (SELECT coalesce(sum(quantity_returned), 0) FROM stg_returns WHERE product_id = p.product_id)::BIGINT
            AS units_returned,
        (SELECT coalesce(sum(net_amount), 0) FROM sales WHERE product_id = p.product_id) AS net_sales,
        (SELECT coalesce(sum(return_amount), 0) FROM stg_returns WHERE product_id = p.product_id) AS return_amount
    FROM stg_products AS p JOIN stg_brands USING (brand_id)
)
SELECT
    *,
    CAST(
        sign(units_returned) * sign(units_sold)
            * ((20000 * abs(units_returned)::HUGEINT + abs(units_sold)) // nullif(2 * abs(units_sold)::HUGEINT, 0))
        AS DECIMAL(33, 0)
    ) * 0.0001 AS return_rate
FROM figures
