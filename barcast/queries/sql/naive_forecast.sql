SELECT ts_code, trade_date, fold, target_next_close AS actual, close AS prediction
FROM full_rows JOIN fold_starts ON row_idx BETWEEN s AND s + 62 AND s + 63 < n_rows
