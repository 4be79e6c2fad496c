-- The periods of each customer's loyalty tier.
WITH versions AS (
    SELECT customer_id, loyalty_tier, delivered.loaded_at AS valid_from
    FROM typed_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, delivered.loaded_at ORDER BY age) = 1
),
starts AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY row_number() OVER w = 1 OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w
)
SELECT
    customer_id, row_number() OVER w AS period_no, loyalty_tier, valid_from,
    lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
