SELECT DISTINCT run_id, ts_code, fold, trade_date,
       CASE WHEN isfinite(actual_next_close) THEN actual_next_close END AS actual_next_close,
       CASE WHEN isfinite(pred_rf) THEN pred_rf END AS pred_rf,
       CASE WHEN isfinite(pred_naive) THEN pred_naive END AS pred_naive,
       CASE WHEN isfinite(pred_linear) THEN pred_linear END AS pred_linear
FROM saved_forecasts
QUALIFY fold = max(fold) OVER (PARTITION BY run_id, ts_code)
