-- Sales with every subtotal over month, brand, channel and category.
SELECT
    grouping(sales_month, s.brand_id, channel, category)::INTEGER AS rolled_up,
    sales_month, s.brand_id, channel, category, count(DISTINCT order_id) AS order_count,
    coalesce(sum(quantity), 0)::BIGINT AS unit_count, coalesce(sum(net_amount), 0) AS net_sales
FROM sold_lines LEFT JOIN current_stores AS s USING (store_id) LEFT JOIN current_products USING (product_id)
GROUP BY CUBE (sales_month, s.brand_id, channel, category)
HAVING count(*) > 0
