SELECT ts_code, trade_date,
       CASE WHEN count(move) OVER w14 = 14 AND min(move) OVER w14 < 0
       THEN 100 - 100 / (1 + avg(greatest(move, 0)) OVER w14 / avg(greatest(-move, 0)) OVER w14)
       END AS rsi_14
FROM bar_returns
WINDOW w14 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 13 PRECEDING)
