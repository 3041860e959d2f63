SELECT s.ts_code, cal_date AS trade_date, if(bar_id IS NULL, 'no_bar', 'zero_volume') AS reason
FROM (SELECT ts_code, min(trade_date) AS first_day, max(trade_date) AS last_day
      FROM normalize_bars GROUP BY ts_code) s
JOIN trade_calendar ON is_open AND cal_date BETWEEN first_day AND last_day
LEFT JOIN normalize_bars b ON b.ts_code = s.ts_code AND b.trade_date = cal_date
WHERE bar_id IS NULL OR vol = 0
