SELECT file_id, line_no, open, high, low, close, pre_close, vol, amount,
       (filled_fields - list_count([open, high, low, close, pre_close, vol, amount]))::INT
           AS junk_fields
FROM typed_lines
