-- The ten best-selling products of each month, brand and category.
WITH monthly AS (
    SELECT
        sales_month, brand_id, category, product_id, sku,
        coalesce(sum(quantity), 0)::BIGINT AS unit_count, coalesce(sum(net_amount), 0) AS net_sales
    FROM sold_lines JOIN current_products USING (product_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT
    sales_month, brand_id, category,
    row_number() OVER (PARTITION BY sales_month, brand_id, category ORDER BY net_sales DESC, product_id) AS sales_rank,
    product_id, sku, unit_count, net_sales
FROM monthly
QUALIFY sales_rank <= 10
