SELECT *, unnest(['random_forest', 'naive', 'linear']) AS model,
       unnest([pred_rf, pred_naive, pred_linear]) AS forecast
FROM scored_rows
