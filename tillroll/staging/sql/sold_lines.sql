-- The current lines of live orders, each with its order's columns.
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS sales_month
FROM current_lines JOIN live_orders USING (order_id)
