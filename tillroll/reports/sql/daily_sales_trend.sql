-- Each day's net sales beside those of the days before it.
WITH days AS (
    SELECT brand_id, channel, order_date, coalesce(sum(net_amount), 0) AS net_sales
    FROM sold_lines JOIN current_stores USING (store_id)
    WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT
    d.*,
    sum(e.net_sales) FILTER (d.order_date - e.order_date < 7) AS net_7d,
    sum(e.net_sales) FILTER (d.order_date - e.order_date < 28) AS net_28d,
    sum(e.net_sales) FILTER (e.order_date >= date_trunc('month', d.order_date)) AS net_month_to_date,
    sum(e.net_sales) FILTER (d.order_date - e.order_date = 364) AS net_year_ago
FROM days AS d
JOIN days AS e
    ON d.brand_id IS NOT DISTINCT FROM e.brand_id AND d.channel IS NOT DISTINCT FROM e.channel
    AND d.order_date - e.order_date BETWEEN 0 AND 364
GROUP BY ALL
