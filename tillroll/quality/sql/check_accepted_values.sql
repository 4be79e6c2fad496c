-- The coded raw values that are not on their list.
SELECT relation, column_name, value AS failing_value, count(*) AS row_count
FROM raw_cells ANTI JOIN allowed_values USING (column_name, value)
WHERE column_name IN (SELECT column_name FROM allowed_values) AND value IS NOT NULL
GROUP BY ALL
