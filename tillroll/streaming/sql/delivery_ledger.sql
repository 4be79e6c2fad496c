-- Each delivered file's lines by status.
SELECT
    file_name, l.source_name,
    count(*) FILTER (status = 'loaded') AS loaded_count, count(*) FILTER (status = 'bad_header') AS bad_header_count,
    count(*) FILTER (status = 'malformed') AS malformed_count, count(*) FILTER (status = 'bad_id') AS bad_id_count,
    max(l.loaded_at) AS last_loaded_at
FROM landed_lines AS l LEFT JOIN judged_lines USING (file_name, line_no)
GROUP BY ALL
