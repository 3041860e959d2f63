SELECT ts_code, trade_date,
       lag(close, 1) OVER w AS close_lag_1,
       lag(return_1, 1) OVER w AS return_lag_1,
       lag(vol, 1) OVER w AS vol_lag_1,
       lag(close, 2) OVER w AS close_lag_2,
       lag(return_1, 2) OVER w AS return_lag_2,
       lag(vol, 2) OVER w AS vol_lag_2,
       lag(close, 3) OVER w AS close_lag_3,
       lag(return_1, 3) OVER w AS return_lag_3,
       lag(vol, 3) OVER w AS vol_lag_3,
       lag(close, 4) OVER w AS close_lag_4,
       lag(return_1, 4) OVER w AS return_lag_4,
       lag(vol, 4) OVER w AS vol_lag_4,
       lag(close, 5) OVER w AS close_lag_5,
       lag(return_1, 5) OVER w AS return_lag_5,
       lag(vol, 5) OVER w AS vol_lag_5
FROM bar_returns
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
