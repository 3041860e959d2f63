SELECT file_id, line_no, ts_code,
       fields[list_position(header, 'trade_date')] AS trade_date,
       fields[list_position(header, 'open')] AS open,
       fields[list_position(header, 'high')] AS high,
       fields[list_position(header, 'low')] AS low,
       fields[list_position(header, 'close')] AS close,
       fields[list_position(header, 'pre_close')] AS pre_close,
       fields[list_position(header, 'vol')] AS vol,
       fields[list_position(header, 'amount')] AS amount
FROM export_lines JOIN export_headers USING (file_id)
WHERE line_no > 0
