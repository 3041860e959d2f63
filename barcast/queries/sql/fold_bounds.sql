SELECT ts_code, fold,
       min(trade_date) AS train_start, max(trade_date) FILTER (role = 'train') AS train_end,
       min(trade_date) FILTER (role = 'test') AS test_start, max(trade_date) AS test_end,
       count(*) FILTER (role = 'train') AS train_rows
FROM walk_forward_splits
GROUP BY ts_code, fold
