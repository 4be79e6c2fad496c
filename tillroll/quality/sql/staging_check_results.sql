-- The verdicts on the staging views.
SELECT * FROM check_results WHERE relation LIKE 'stg%'
