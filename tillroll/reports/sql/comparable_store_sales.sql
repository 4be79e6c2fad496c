-- 2025 against 2024 for the stores that opened before both.
WITH figures AS (
    SELECT
        store_id, brand_id, store_type,
        count(DISTINCT order_id) FILTER (year(order_date) = 2024) AS prior_orders,
        count(DISTINCT order_id) FILTER (year(order_date) = 2025) AS year_orders,
        coalesce(sum(net_amount) FILTER (year(order_date) = 2024), 0) AS prior_net,
        coalesce(sum(net_amount) FILTER (year(order_date) = 2025), 0) AS year_net,
        CASE WHEN prior_net > 0 THEN CAST(
            sign(year_net) * ((2000000 * abs(year_net) + 100 * prior_net)::HUGEINT // (200 * prior_net)::HUGEINT)
            AS DECIMAL(33, 0)
        ) * 0.0001 END AS sales_ratio
    FROM current_stores LEFT JOIN sold_lines USING (store_id)
    WHERE opened_date < '2024-01-01'
    GROUP BY 1, 2, 3
)
SELECT *, if(sales_ratio IS NULL, NULL, rank() OVER (PARTITION BY brand_id ORDER BY sales_ratio DESC)) AS brand_rank
FROM figures
