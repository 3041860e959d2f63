SELECT ts_code, trade_date,
       (close - open) / nullif(open, 0) AS intraday_return,
       (high - low) / nullif(close, 0) AS high_low_spread,
       (open - close) / nullif(close, 0) AS open_close_spread
FROM normalize_bars
