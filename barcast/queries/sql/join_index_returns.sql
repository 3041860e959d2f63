SELECT ts_code, trade_date, close, index_code, index_return_1
FROM normalize_bars
LEFT JOIN watched USING (ts_code)
LEFT JOIN index_returns USING (index_code, trade_date)
