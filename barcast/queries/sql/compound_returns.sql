SELECT *, 20 * product(1 + coalesce(day_return, 0)) OVER w AS compounded
FROM (SELECT ts_code, trade_date,
             CASE WHEN close > 0 AND pre_close > 0 THEN close / pre_close - 1 END AS day_return
      FROM normalize_bars)
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
