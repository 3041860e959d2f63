WITH counts AS (
    SELECT ts_code, count(*) AS stored_rows, count(*) - count(trade_date) AS bad_date_rows,
           count(trade_date) - count(DISTINCT trade_date) AS duplicate_rows,
           count(DISTINCT trade_date) AS n_bars
    FROM typed_rows GROUP BY ts_code
), findings AS (
    SELECT *,
           (SELECT count(*) FROM normalize_bars WHERE ts_code = c.ts_code
                AND list_count([open, high, low, close, pre_close, vol, amount]) < 7) AS null_bars,
           (SELECT count(*) FROM missing_trading_days WHERE ts_code = c.ts_code) AS missing_days,
           (SELECT count(*) FROM flag_anomalies WHERE ts_code = c.ts_code) AS anomalies,
           (SELECT count(*) FROM complete_rows WHERE ts_code = c.ts_code) AS model_rows
    FROM counts c
)
SELECT *, len(list_filter([1, 2, 3, 4, 5], lambda k: 252 + 63 * k < model_rows)) AS folds
FROM findings
