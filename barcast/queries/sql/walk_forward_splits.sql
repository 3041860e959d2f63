SELECT ts_code, fold, row_idx, trade_date, if(row_idx < s, 'train', 'test') AS role
FROM full_rows JOIN fold_starts ON row_idx < s + 63 AND s + 63 < n_rows
