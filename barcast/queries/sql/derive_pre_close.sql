SELECT ts_code, trade_date, pre_close,
       if(row_number() OVER w = 1, close, lag(close) OVER w) AS derived_pre_close,
       pre_close <> derived_pre_close AS differs
FROM normalize_bars
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
