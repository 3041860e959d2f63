SELECT f.file_id, ts_code, coalesce(fields, []) AS header
FROM csv_files f LEFT JOIN export_lines l ON l.file_id = f.file_id AND line_no = 0
