-- The values that several raw rows hold in a column that must be unique.
SELECT relation, column_name, value AS failing_value, count(*) AS row_count
FROM raw_cells JOIN declared_checks USING (relation, column_name)
WHERE check_name = 'unique' AND value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
