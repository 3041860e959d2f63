SELECT ts_code AS index_code, trade_date,
       close / nullif(lag(close) OVER w, 0) - 1 AS index_return_1
FROM clean_index_bars
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
