-- The rows and values behind the failures of every declared check.
WITH cells AS MATERIALIZED (
    SELECT relation, column_name, row_id::VARCHAR AS row_key, value FROM raw_cells
    UNION ALL SELECT relation, column_name, row_key, value FROM built_cells
), tallies AS (SELECT relation, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT c.relation, c.column_name, check_name, row_key, cells.value AS failing_value, 1::BIGINT AS row_count
FROM declared_checks AS c
JOIN cells USING (relation, column_name)
LEFT JOIN tallies AS parent
    ON parent.relation = parent_relation AND parent.column_name = c.column_name AND parent.value = cells.value
WHERE CASE check_name
    WHEN 'not_null' THEN cells.value IS NULL
    WHEN 'relationships' THEN cells.value IS NOT NULL AND parent.n IS NULL
    WHEN 'non_negative' THEN starts_with(cells.value, '-')
END
UNION ALL
SELECT relation, column_name, check_name, NULL, value, n
FROM declared_checks
JOIN tallies USING (relation, column_name)
WHERE value IS NOT NULL AND CASE check_name
    WHEN 'unique' THEN n > 1
    WHEN 'accepted_values' THEN NOT EXISTS (
        SELECT * FROM allowed_values AS a WHERE a.column_name = tallies.column_name AND a.value = tallies.value)
END
