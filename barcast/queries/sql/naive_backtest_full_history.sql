SELECT ts_code, ((row_idx - 252) // 63 + 1)::INT AS fold,
       min(trade_date) AS test_start, max(trade_date) AS test_end,
       sqrt(avg(pow(target_next_close - close, 2))) AS rmse,
       avg(abs(target_next_close - close)) AS mae,
       100 * avg(abs((target_next_close - close) / nullif(target_next_close, 0))) AS mape
FROM full_rows
WHERE row_idx >= 252 AND 252 + 63 * fold < n_rows
GROUP BY ts_code, fold
