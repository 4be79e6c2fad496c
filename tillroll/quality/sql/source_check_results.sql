-- The verdicts on the raw tables.
SELECT * FROM check_results WHERE relation LIKE 'raw%'
