-- The verdicts on the marts.
SELECT * FROM check_results WHERE relation LIKE 'fct%'
