-- How many days after their event the rows of each feed and month arrived.
WITH arrivals AS (
    SELECT 'raw_orders' AS table_name, delivered.loaded_at AS loaded_at, order_date AS event_date FROM typed_orders
    UNION ALL SELECT 'raw_returns', delivered.loaded_at, return_date FROM typed_returns
    UNION ALL SELECT 'raw_inventory', delivered.loaded_at, snapshot_date FROM typed_inventory
),
lags AS (SELECT *, loaded_at::DATE - event_date AS days FROM arrivals)
SELECT
    table_name, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS row_count,
    count(*) - count(days) AS undated_count, count(*) FILTER (days > 1) AS late_count,
    list(days ORDER BY days)[(99 * count(days) + 99) // 100] AS p99_lag_days,
    max(days) AS max_lag_days, max(loaded_at) AS last_loaded_at
FROM lags
GROUP BY 1, 2
