SELECT DISTINCT * RENAME (actual_next_close AS actual)
FROM saved_forecasts
WHERE isfinite(actual_next_close) AND isfinite(pred_rf) AND isfinite(pred_naive)
    AND isfinite(pred_linear)
