SELECT *, close / nullif(lag(close) OVER w, 0) - 1 AS return_1, close - lag(close) OVER w AS move
FROM normalize_bars
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
