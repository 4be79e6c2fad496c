-- The rows and the id range of each table's outcomes.
SELECT table_name, outcome, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM quarantine_outcomes
GROUP BY ALL
