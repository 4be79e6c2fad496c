-- Daily sales over current rows: what the refreshed table must hold after any sequence of loads.
SELECT
    order_date, brand_id, brand_name, channel,
    count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS unit_count,
    sum(gross_amount) AS gross_sales, sum(discount_amount) AS total_discount, sum(net_amount) AS net_sales,
    strftime(order_date, '%Y-%m-%d') || '|' || brand_id || '|' || channel AS daily_sales_key
FROM sold_lines JOIN current_stores USING (store_id) JOIN typed_brands USING (brand_id)
WHERE is_current
GROUP BY ALL
