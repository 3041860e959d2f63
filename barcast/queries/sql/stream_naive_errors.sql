SELECT ts_code, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS n_pairs,
       sqrt(avg(pow(target_next_close - close, 2))) AS rmse,
       avg(abs(target_next_close - close)) AS mae,
       100 * avg(abs((target_next_close - close) / nullif(target_next_close, 0))) AS mape
FROM normalize_bars JOIN next_day_targets USING (ts_code, trade_date)
WHERE close IS NOT NULL AND target_next_close IS NOT NULL
GROUP BY ALL
