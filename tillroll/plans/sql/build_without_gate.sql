-- Each relation's rows, and what its checks find.
WITH cells AS (SELECT relation, column_name FROM raw_cells UNION ALL SELECT relation, column_name FROM built_cells),
sizes AS (SELECT relation, count(*) // count(DISTINCT column_name) AS row_count FROM cells GROUP BY ALL)
SELECT
    relation, CASE relation[:3] WHEN 'raw' THEN 'source' WHEN 'stg' THEN 'view' ELSE 'mart' END AS kind,
    coalesce(row_count, 0) AS row_count, count(*) AS check_count,
    count(*) FILTER (failures > 0) AS warning_count, sum(failures)::BIGINT AS failures
FROM check_results LEFT JOIN sizes USING (relation)
GROUP BY ALL
