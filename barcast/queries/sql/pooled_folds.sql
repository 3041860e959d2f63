WITH bounds AS (
    SELECT fold, dates[s] AS train_end, dates[s + 1] AS test_start, dates[s + 63] AS test_end
    FROM (SELECT list(DISTINCT trade_date ORDER BY trade_date) AS dates FROM full_rows)
    JOIN fold_starts ON len(dates) > s + 63
)
SELECT fold, train_end, test_start, test_end,
       count(*) FILTER (trade_date < test_start AND target_date <= test_start) AS train_rows,
       count(*) FILTER (trade_date < test_start AND target_date > test_start) AS purged_rows,
       count(*) FILTER (trade_date >= test_start) AS test_rows,
       count(DISTINCT ts_code) FILTER (trade_date >= test_start) AS test_symbols
FROM full_rows
JOIN next_day_targets USING (ts_code, trade_date)
JOIN bounds ON trade_date <= test_end
GROUP BY ALL
