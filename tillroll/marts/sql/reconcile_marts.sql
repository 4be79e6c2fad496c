-- Each brand's units and net sales according to the three sales marts.
WITH figures AS (
    SELECT brand_id, 'daily' AS mart, unit_count AS units, net_sales FROM fct_daily_sales
    UNION ALL SELECT brand_id, 'store', unit_count, net_sales FROM fct_store_performance
    UNION ALL SELECT brand_id, 'product', units_sold, net_sales FROM fct_return_rates
)
SELECT
    brand_id,
    coalesce(sum(units) FILTER (mart = 'daily'), 0)::BIGINT AS daily_units,
    coalesce(sum(units) FILTER (mart = 'store'), 0)::BIGINT AS store_units,
    coalesce(sum(units) FILTER (mart = 'product'), 0)::BIGINT AS product_units,
    coalesce(sum(net_sales) FILTER (mart = 'daily'), 0) AS daily_net,
    coalesce(sum(net_sales) FILTER (mart = 'store'), 0) AS store_net,
    coalesce(sum(net_sales) FILTER (mart = 'product'), 0) AS product_net,
    daily_units = store_units AND daily_units = product_units AND daily_net = store_net AND daily_net = product_net
        AS is_balanced
FROM figures
GROUP BY brand_id
