-- Why and how soon sold lines come back.
WITH lags AS (
    SELECT
        category, channel, return_reason, quantity_returned, return_amount,
        if(return_date >= order_date, return_date - order_date, NULL) AS days
    FROM sold_lines AS l
    JOIN current_returns USING (order_item_id)
    LEFT JOIN current_products AS p ON p.product_id = l.product_id
)
SELECT
    category, channel, return_reason, count(*) AS return_count,
    coalesce(sum(quantity_returned), 0)::BIGINT AS units_returned, coalesce(sum(return_amount), 0) AS refunds,
    count(*) / sum(count(*)) OVER (PARTITION BY category, channel) AS reason_share,
    list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days
FROM lags
GROUP BY 1, 2, 3
