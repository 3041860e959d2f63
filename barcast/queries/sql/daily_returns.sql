SELECT ts_code, trade_date, return_1, filled / nullif(lag(filled) OVER w, 0) - 1 AS return_1_filled
FROM (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date)
                    AS filled
      FROM bar_returns)
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
