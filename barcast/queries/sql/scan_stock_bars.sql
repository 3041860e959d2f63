SELECT ts_code, trade_date, open, high, low, close, pre_close, vol, amount
FROM normalize_bars JOIN watched USING (ts_code)
WHERE trade_date BETWEEN start_date AND end_date
