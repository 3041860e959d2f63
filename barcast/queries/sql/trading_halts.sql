WITH open_days AS (
    SELECT cal_date AS trade_date, row_number() OVER (ORDER BY cal_date) AS day_no
    FROM trade_calendar WHERE is_open
), marked AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS halt
    FROM missing_trading_days JOIN open_days USING (trade_date)
), halts AS (
    SELECT ts_code, min(trade_date) AS halt_start, max(trade_date) AS halt_end,
           count(*) AS halt_days, count(*) FILTER (reason = 'zero_volume') AS zero_volume_days
    FROM marked GROUP BY ts_code, halt
)
SELECT h.*, earlier.close AS close_before, later.close AS close_after
FROM halts h
ASOF LEFT JOIN normalize_bars earlier
    ON earlier.ts_code = h.ts_code AND halt_start > earlier.trade_date
ASOF LEFT JOIN normalize_bars later ON later.ts_code = h.ts_code AND halt_end < later.trade_date
