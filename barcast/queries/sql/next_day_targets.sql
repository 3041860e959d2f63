SELECT ts_code, trade_date, lead(trade_date) OVER w AS target_date,
       lead(close) OVER w AS target_next_close,
       lead(close) OVER w / nullif(close, 0) - 1 AS target_next_return
FROM normalize_bars
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
