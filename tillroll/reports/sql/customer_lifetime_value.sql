-- Each current customer's orders, sales and refunds.
WITH lines AS (
    SELECT *, (SELECT sum(return_amount) FROM current_returns WHERE order_item_id = l.order_item_id) AS refund
    FROM sold_lines AS l
)
SELECT
    customer_id, brand_id, loyalty_tier, count(DISTINCT order_id) AS order_count,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(net_amount), 0) AS net_sales, coalesce(sum(refund), 0) AS refunds,
    net_sales - refunds AS lifetime_value,
    CAST(
        sign(net_sales) * (((200 * abs(net_sales))::HUGEINT + order_count) // nullif(2 * order_count, 0))
        AS DECIMAL(35, 0)
    ) * 0.01 AS avg_order_value
FROM typed_customers LEFT JOIN lines USING (customer_id)
WHERE is_current
GROUP BY 1, 2, 3
