-- The violations and the verdict of every integrity rule.
SELECT
    audit, table_name, rule, count(*) FILTER (is_violation) AS violations, if(violations = 0, 'pass', 'fail') AS status
FROM audit_judgements
GROUP BY 1, 2, 3
