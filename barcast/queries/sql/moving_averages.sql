SELECT ts_code, trade_date,
       CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma_5,
       CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS ma_10,
       CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma_20,
       CASE WHEN count(vol) OVER w5 = 5 THEN avg(vol) OVER w5 END AS volume_mean_5,
       CASE WHEN count(vol) OVER w10 = 10 THEN avg(vol) OVER w10 END AS volume_mean_10,
       CASE WHEN count(vol) OVER w20 = 20 THEN avg(vol) OVER w20 END AS volume_mean_20
FROM normalize_bars
WINDOW w5 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 4 PRECEDING),
       w10 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 9 PRECEDING),
       w20 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 19 PRECEDING)
