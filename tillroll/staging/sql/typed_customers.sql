-- Every raw customer row typed, with the row as delivered and its place among its id's rows, newest first.
SELECT
    customer_id, brand_id, first_name, last_name, email, city, province, loyalty_tier,
    CASE WHEN regexp_full_match(r.signup_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(r.signup_date, ' ') >= '0001'
         THEN try_cast(trim(r.signup_date, ' ') AS DATE) END AS signup_date,
    r AS delivered,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC, brand_id DESC, first_name DESC, last_name DESC, email DESC, city DESC,
            province DESC, loyalty_tier DESC, r.signup_date DESC
    ) AS age,
    customer_id IS NOT NULL AND age = 1 AS is_current
FROM raw_customers AS r
