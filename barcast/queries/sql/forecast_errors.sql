SELECT run_id, ts_code, fold, model, count(*) AS n_rows,
       count(*) FILTER (actual = 0) AS n_zero_actuals,
       sqrt(avg(pow(actual - forecast, 2))) AS rmse,
       avg(abs(actual - forecast)) AS mae,
       100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape
FROM model_forecasts
GROUP BY ALL
