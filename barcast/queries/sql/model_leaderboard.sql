WITH latest AS (
    SELECT ts_code, first(run_id ORDER BY saved_at DESC, run_id DESC) AS run_id
    FROM scored_rows GROUP BY ts_code
), means AS (
    SELECT ts_code, model, avg(rmse) AS rmse, avg(mape) AS mape
    FROM forecast_errors JOIN latest USING (ts_code, run_id) GROUP BY ALL
), compared AS (
    SELECT *, min(rmse) OVER (PARTITION BY ts_code) AS best,
           min(rmse) FILTER (model = 'naive') OVER (PARTITION BY ts_code) AS naive
    FROM means
)
SELECT model, count(*) AS n_symbols, count(*) FILTER (rmse - best <= 1e-9 * rmse) AS best_symbols,
       count(*) FILTER (naive - rmse > 1e-9 * naive) AS beats_naive,
       avg(mape) AS mean_mape, median(mape) AS median_mape
FROM compared
GROUP BY model
