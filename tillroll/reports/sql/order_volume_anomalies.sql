-- Each brand's daily orders against the median of the same weekday in the eight weeks before.
WITH counts AS (
    SELECT brand_id, order_date, count(*) AS n
    FROM live_orders JOIN current_stores USING (store_id)
    WHERE order_date BETWEEN '2024-01-01' AND '2025-12-31' AND brand_id IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT brand_id, DATE '2024-01-01' + unnest(range(731))::INTEGER AS order_date
    FROM (SELECT DISTINCT brand_id FROM counts)
),
days AS (SELECT brand_id, order_date, coalesce(n, 0) AS n FROM calendar LEFT JOIN counts USING (brand_id, order_date))
SELECT
    d.brand_id, d.order_date, d.n AS order_count, median(e.n)::DOUBLE AS baseline,
    CASE
        WHEN baseline < 5 THEN 'too_few' WHEN d.n > 2 * baseline THEN 'spike' WHEN 2 * d.n < baseline THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM days AS d
JOIN days AS e ON e.brand_id = d.brand_id AND d.order_date - e.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.order_date >= '2024-02-26'
GROUP BY 1, 2, 3
