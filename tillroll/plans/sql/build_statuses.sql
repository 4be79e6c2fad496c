-- The report of a gated build, without its messages: what passes, fails, or is held back by something before it.
WITH checks AS (
    SELECT relation || '.' || column_name || '.' || check_name AS name, relation, parent_relation, status, failures
    FROM check_results JOIN declared_checks USING (relation, column_name, check_name)
),
views AS (
    SELECT
        'stg' || relation[4:] AS name,
        CASE
            WHEN max(failures) > 0 THEN 'skip'
            WHEN relation IN (SELECT table_name FROM audit_casts) THEN 'error'
            ELSE 'pass'
        END AS status
    FROM checks WHERE relation LIKE 'raw%' GROUP BY relation
),
view_checks AS (
    SELECT c.name, relation, if(v.status = 'pass' AND coalesce(p.status, 'pass') = 'pass', c.status, 'skip') AS status
    FROM checks AS c JOIN views AS v ON v.name = relation LEFT JOIN views AS p ON p.name = parent_relation
),
mart_inputs (name, inputs) AS (VALUES
    ('fct_daily_sales', ['stg_order_items', 'stg_orders', 'stg_stores', 'stg_brands']),
    ('fct_store_performance', ['stg_order_items', 'stg_orders', 'stg_stores', 'stg_brands']),
    ('fct_inventory_availability', ['stg_inventory', 'stg_stores', 'stg_products', 'stg_brands']),
    ('fct_return_rates', ['stg_order_items', 'stg_orders', 'stg_returns', 'stg_products', 'stg_brands'])
),
marts AS (
    SELECT m.name, if(bool_and(c.status = 'pass'), 'pass', 'skip') AS status
    FROM mart_inputs AS m JOIN view_checks AS c ON list_contains(inputs, c.relation)
    GROUP BY m.name
),
mart_checks AS (
    SELECT c.name, if(m.status = 'pass', c.status, 'skip') AS status
    FROM checks AS c JOIN marts AS m ON m.name = relation
),
entries AS (
    SELECT DISTINCT relation AS name, 'source' AS kind, 'pass' AS status FROM checks WHERE relation LIKE 'raw%'
    UNION ALL SELECT name, 'check', status FROM checks WHERE relation LIKE 'raw%'
    UNION ALL SELECT name, 'view', status FROM views
    UNION ALL SELECT name, 'check', status FROM view_checks
    UNION ALL SELECT name, 'mart', status FROM marts
    UNION ALL SELECT name, 'check', status FROM mart_checks
)
SELECT name, kind, e.status, if(e.status = 'skip', NULL, failures) AS failures
FROM entries AS e LEFT JOIN checks USING (name)
