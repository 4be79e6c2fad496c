-- The raw rows whose foreign key names no parent.
SELECT c.relation, c.column_name, parent_relation, c.row_id, c.value::BIGINT AS failing_value
FROM raw_cells AS c JOIN declared_checks USING (relation, column_name)
ANTI JOIN raw_cells AS p ON p.relation = parent_relation AND p.column_name = c.column_name AND p.value = c.value
WHERE check_name = 'relationships' AND c.value IS NOT NULL
