WITH days AS (
    SELECT * FROM scored_rows
    WHERE actual > 0 AND pred_naive > 0
    QUALIFY fold = max(fold) OVER (PARTITION BY run_id, ts_code, trade_date)
), positions AS (
    SELECT *, unnest(['random_forest', 'linear', 'buy_and_hold']) AS strategy,
        unnest([pred_rf > pred_naive, pred_linear > pred_naive, true]) AS held
    FROM days
), moves AS (
    SELECT *, if(held, actual / pred_naive, 1) AS move, held != lag(held, 1, false) OVER w AS traded
    FROM positions WINDOW w AS (PARTITION BY run_id, ts_code, strategy ORDER BY trade_date)
), worth AS (
    SELECT *, product(move * if(traded, 0.999, 1)) OVER w AS net
    FROM moves WINDOW w AS (PARTITION BY run_id, ts_code, strategy ORDER BY trade_date)
), peaks AS (
    SELECT *, greatest(1, max(net) OVER w) AS peak
    FROM worth WINDOW w AS (PARTITION BY run_id, ts_code, strategy ORDER BY trade_date)
)
SELECT run_id, ts_code, strategy, count(*) AS n_days, count(*) FILTER (held) AS days_held,
    count(*) FILTER (traded) AS trades, product(move) - 1 AS gross_return,
    arg_max(net, trade_date) - 1 AS net_return, max(1 - net / peak) AS max_drawdown
FROM peaks
GROUP BY ALL
