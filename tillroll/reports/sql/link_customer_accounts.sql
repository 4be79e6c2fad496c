-- Each account with the smallest account that it can reach through shared match values.
WITH RECURSIVE accounts AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS('^(email|first_name|last_name|city)$'), ' ')), '')
    FROM typed_customers WHERE is_current
),
holders AS (
    SELECT customer_id, [email] AS value FROM accounts WHERE email IS NOT NULL
    UNION ALL
    SELECT customer_id, [first_name, last_name, city] FROM accounts WHERE first_name || last_name || city IS NOT NULL
),
genuine AS (SELECT * FROM holders QUALIFY count(*) OVER (PARTITION BY value) <= 20),
links AS (SELECT a.customer_id AS here, b.customer_id AS there FROM genuine AS a JOIN genuine AS b USING (value)),
reached (customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, there FROM reached JOIN links ON here = other
)
SELECT customer_id, min(other) AS person_id, count(*) AS account_count FROM reached GROUP BY ALL
