SELECT run_id, ts_code, fold, model, unnest(['rmse', 'mae', 'mape']) AS metric,
       unnest([rmse, mae, mape]) AS x
FROM forecast_errors
