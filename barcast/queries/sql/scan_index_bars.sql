SELECT b.ts_code, trade_date, open, high, low, close, pre_close, vol, amount,
       count(*) AS requested_by
FROM clean_index_bars b
JOIN watched ON index_code = b.ts_code AND trade_date BETWEEN start_date AND end_date
GROUP BY ALL
