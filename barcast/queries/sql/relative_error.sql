SELECT *, 100 * (model_mean / nullif(naive_mean, 0) - 1) AS percent_above_naive
FROM (SELECT run_id, ts_code, metric, unnest(['random_forest', 'linear']) AS model,
             unnest([random_forest_mean, linear_mean]) AS model_mean, naive_mean
      FROM metrics_summary)
