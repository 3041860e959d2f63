WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT * FROM price_history
), steps AS (
    SELECT ts_code, trade_date, row_idx, 1 AS age, close AS fast, close AS slow, close * 0 AS signal
    FROM numbered WHERE row_idx = 0
    UNION ALL
    SELECT b.ts_code, b.trade_date, b.row_idx, if(close IS NULL, age + 1, 1),
           coalesce((pow(11 / 13, age) * fast + 2 / 13 * close) / (pow(11 / 13, age) + 2 / 13),
               fast, close) AS new_fast,
           coalesce((pow(25 / 27, age) * slow + 2 / 27 * close) / (pow(25 / 27, age) + 2 / 27),
               slow, close) AS new_slow,
           coalesce(0.8 * signal + 0.2 * (new_fast - new_slow), new_fast - new_slow)
    FROM steps s JOIN numbered b ON b.ts_code = s.ts_code AND b.row_idx = s.row_idx + 1
)
SELECT ts_code, trade_date, fast AS ema_12, slow AS ema_26, fast - slow AS macd,
       signal AS macd_signal, fast - slow - signal AS macd_hist
FROM steps
