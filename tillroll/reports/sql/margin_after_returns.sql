-- Monthly margin per brand and category.
WITH entries AS (
    SELECT
        sales_month, brand_id, category, net_amount, NULL AS return_amount, quantity * unit_cost AS cost,
        quantity IS NULL OR unit_cost IS NULL AS is_uncosted
    FROM sold_lines JOIN current_products USING (product_id)
    UNION ALL
    SELECT
        date_trunc('month', return_date)::DATE, brand_id, category, NULL, return_amount,
        -quantity_returned * unit_cost, false
    FROM current_returns JOIN current_products USING (product_id)
)
SELECT
    sales_month, brand_id, category, coalesce(sum(net_amount), 0) AS net_sales,
    coalesce(sum(return_amount), 0) AS refunds, coalesce(sum(cost), 0) AS cost_of_goods,
    net_sales - refunds - cost_of_goods AS margin, count(*) FILTER (is_uncosted) AS uncosted_lines
FROM entries
GROUP BY 1, 2, 3
