-- How many of each month's new buyers order in each later month.
WITH placed AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM live_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL)
SELECT
    cohort_month, date_diff('month', cohort_month, order_date) AS months_since,
    count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
    active_customers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
