SELECT CASE WHEN actual < 0.95::DOUBLE * pred_naive THEN 'sharp_fall'
            WHEN actual < pred_naive THEN 'fall'
            WHEN actual = pred_naive THEN 'flat'
            WHEN actual > 1.05::DOUBLE * pred_naive THEN 'sharp_rise' ELSE 'rise' END AS price_move,
       model, count(*) AS n_rows, count(*) FILTER (forecast > actual) AS too_high,
       100 * avg((forecast - actual) / actual) AS bias_percent,
       100 * avg(abs(forecast - actual) / actual) AS mape
FROM model_forecasts
WHERE actual > 0 AND pred_naive > 0
GROUP BY ALL
