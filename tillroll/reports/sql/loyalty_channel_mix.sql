-- Monthly sales by channel and by the tier held on the day of the order.
WITH tiered AS (
    SELECT *, (
        SELECT loyalty_tier FROM typed_customers
        WHERE customer_id = l.customer_id AND delivered.loaded_at::DATE <= l.order_date
        ORDER BY age LIMIT 1
    ) AS loyalty_tier
    FROM sold_lines AS l WHERE order_date IS NOT NULL
)
SELECT
    sales_month, loyalty_tier, channel, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(net_amount), 0) AS net_sales,
    coalesce(sum(discount_amount), 0) AS total_discount,
    order_count / sum(order_count) OVER (PARTITION BY sales_month, loyalty_tier) AS channel_share
FROM tiered
GROUP BY 1, 2, 3
