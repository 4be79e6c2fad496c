-- Per category, the slope of log units on log price within products.
WITH months AS (
    SELECT category, product_id, sales_month, ln(sum(quantity)) AS y, ln(sum(gross_amount) / sum(quantity)) AS x
    FROM sold_lines AS l JOIN current_products USING (product_id)
    WHERE order_date IS NOT NULL AND quantity > 0 AND l.unit_price > 0 GROUP BY ALL
),
centred AS (
    SELECT category, product_id, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM months WINDOW w AS (PARTITION BY product_id)
)
SELECT
    category, count(DISTINCT product_id) AS product_count, count(*) AS observation_count,
    if(sum(dx * dx) < 1e-9, NULL, sum(dx * dy) / sum(dx * dx)) AS elasticity
FROM centred
GROUP BY category
