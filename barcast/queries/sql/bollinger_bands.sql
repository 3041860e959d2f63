SELECT ts_code, trade_date, mid AS bb_mid_20,
       mid + 2 * deviation AS bb_upper_20, mid - 2 * deviation AS bb_lower_20,
       4 * deviation / nullif(mid, 0) AS bb_width_20
FROM (SELECT *, CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS mid,
             stddev(close) OVER w20 AS deviation
      FROM normalize_bars
      WINDOW w20 AS (PARTITION BY ts_code ORDER BY trade_date ROWS 19 PRECEDING))
