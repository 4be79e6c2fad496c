-- The negative values in staging and mart columns that must not have any.
SELECT relation, column_name, value::DECIMAL(38, 4) AS failing_value
FROM built_cells JOIN declared_checks USING (relation, column_name)
WHERE check_name = 'non_negative' AND starts_with(value, '-')
