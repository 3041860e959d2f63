SELECT bar_id, ts_code, fetched_at, trade_date AS raw_date,
       CASE WHEN regexp_full_match(trim(trade_date, ' '),
           '(?s)(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T].*)?')
       THEN try_strptime(left(translate(trim(trade_date, ' '), '-/', ''), 8), '%Y%m%d')::DATE END
           AS trade_date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(pre_close) THEN pre_close END AS pre_close,
       CASE WHEN isfinite(vol) THEN vol END AS vol,
       CASE WHEN isfinite(amount) THEN amount END AS amount
FROM index_bars
