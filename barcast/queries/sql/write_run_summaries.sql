SELECT run_id, ts_code, test_start, test_end, folds,
       list_position(['rmse', 'mae', 'mape'], metric) AS list_position,
       metric, random_forest_mean, naive_mean, linear_mean
FROM metrics_summary
JOIN (SELECT run_id, ts_code, min(trade_date)::TEXT AS test_start,
             max(trade_date)::TEXT AS test_end, count(DISTINCT fold) AS folds
      FROM scored_rows GROUP BY ALL) USING (run_id, ts_code)
