-- Each product's place in its brand's cumulative net sales.
WITH totals AS (
    SELECT product_id, brand_id, coalesce(sum(net_amount), 0) AS net_sales
    FROM current_products LEFT JOIN sold_lines USING (product_id) GROUP BY ALL
),
ranked AS (
    SELECT
        product_id, row_number() OVER w AS sales_rank, sum(net_sales) OVER w AS cumulative_net,
        sum(net_sales) OVER (PARTITION BY brand_id) AS total
    FROM totals WHERE net_sales > 0
    WINDOW w AS (PARTITION BY brand_id ORDER BY net_sales DESC, product_id)
)
SELECT
    product_id, brand_id, net_sales, sales_rank, cumulative_net,
    CASE
        WHEN sales_rank IS NULL THEN 'D'
        WHEN cumulative_net - net_sales < 0.8 * total THEN 'A'
        WHEN cumulative_net - net_sales < 0.95 * total THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM totals LEFT JOIN ranked USING (product_id)
