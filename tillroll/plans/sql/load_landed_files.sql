-- Every delivered record with its status.
SELECT file_name, line_no, source_name, status, array_to_string(fields, '|') AS record FROM judged_lines
