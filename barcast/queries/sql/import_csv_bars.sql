SELECT file_id, ts_code, trade_date, open, high, low, close, pre_close, vol, amount, line_no
FROM typed_lines
WHERE file_id IN (SELECT file_id FROM validate_csv_files WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no) = 1
