-- The raw rows that lack a required value.
SELECT relation, column_name, row_id
FROM raw_cells JOIN declared_checks USING (relation, column_name)
WHERE check_name = 'not_null' AND value IS NULL
