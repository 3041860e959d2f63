WITH lagged AS (
    SELECT ts_code, lag_bars, close, return_1, lag(close, lag_bars) OVER w AS old_close,
           lag(return_1, lag_bars) OVER w AS old_return
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS lag_bars FROM bar_returns)
    WINDOW w AS (PARTITION BY ts_code, lag_bars ORDER BY trade_date)
), pairs AS (
    SELECT ts_code, lag_bars, close + 0 * old_close AS c, old_close + 0 * close AS old_c,
           return_1 + 0 * old_return AS r, old_return + 0 * return_1 AS old_r
    FROM lagged
)
SELECT ts_code, lag_bars, count(c) AS close_pairs,
       CASE WHEN min(c) < max(c) AND min(old_c) < max(old_c)
       THEN corr(c, old_c) END AS close_corr,
       count(r) AS return_pairs,
       CASE WHEN min(r) < max(r) AND min(old_r) < max(old_r)
       THEN corr(r, old_r) END AS return_corr
FROM pairs
GROUP BY ALL
