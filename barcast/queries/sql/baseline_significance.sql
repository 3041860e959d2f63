SELECT run_id, ts_code, model, count(*) AS n_rows, avg(excess) AS excess_squared_error,
       avg(excess) / nullif(stddev(excess) / sqrt(count(*)), 0) AS statistic,
       CASE WHEN statistic < -1.96 THEN 'better' WHEN statistic > 1.96 THEN 'worse'
            ELSE 'undecided' END AS verdict
FROM (SELECT *, pow(actual - forecast, 2) - pow(actual - pred_naive, 2) AS excess
      FROM model_forecasts WHERE model <> 'naive')
GROUP BY run_id, ts_code, model
