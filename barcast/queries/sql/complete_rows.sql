SELECT ts_code, trade_date, row_idx, close, target_next_close, target_next_return
FROM full_rows
