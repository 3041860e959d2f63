SELECT ts_code, trade_date, count(*) OVER (PARTITION BY ts_code) AS n_bars, close, return_1,
       ma_5, ma_10, ma_20, volatility_20, volume_mean_20, macd, macd_signal, macd_hist, rsi_14,
       bb_width_20
FROM feature_table
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY ts_code)
