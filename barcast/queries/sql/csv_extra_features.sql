WITH extras AS (
    SELECT file_id, header, unnest(list_distinct(header)) AS column_name
    FROM export_headers JOIN validate_csv_files USING (file_id)
    WHERE status = 'ok'
), cells AS (
    SELECT e.file_id, column_name, b.line_no, fields[list_position(header, column_name)] AS cell
    FROM extras e
    LEFT JOIN import_csv_bars b ON b.file_id = e.file_id
    LEFT JOIN export_lines l ON l.file_id = b.file_id AND l.line_no = b.line_no
    WHERE column_name NOT IN
        ('ts_code', 'trade_date', 'open', 'high', 'low', 'close', 'pre_close', 'vol', 'amount')
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell,
               ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
           AND isfinite(try_cast(cell AS DOUBLE))
           THEN try_cast(cell AS DOUBLE) END AS x
    FROM cells
)
SELECT file_id, column_name, count(line_no) - count(cell) AS n_blank, count(x) AS n_numbers,
       count(cell) - count(x) AS n_other, min(x) AS min_value, max(x) AS max_value,
       n_numbers > 0 AND n_other = 0 AS is_feature
FROM typed
GROUP BY file_id, column_name
