SELECT ts_code, replace(ts_code, '.', '_') || '_daily.csv' AS file_name, count(*) AS n_bars,
       sum(7 - list_count([open, high, low, close, pre_close, vol, amount]))::BIGINT
           AS null_measures,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(close ORDER BY trade_date) AS last_close
FROM normalize_bars
GROUP BY ts_code
