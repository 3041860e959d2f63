SELECT ts_code, trade_date,
       CASE WHEN count(return_1) OVER w5 = 5 THEN stddev(return_1) OVER w5 END AS volatility_5,
       CASE WHEN count(return_1) OVER w10 = 10 THEN stddev(return_1) OVER w10 END AS volatility_10,
       CASE WHEN count(return_1) OVER w20 = 20 THEN stddev(return_1) OVER w20 END AS volatility_20
FROM bar_returns
WINDOW w5 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 4 PRECEDING),
       w10 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 9 PRECEDING),
       w20 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 19 PRECEDING)
