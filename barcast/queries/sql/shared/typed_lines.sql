SELECT file_id, line_no, ts_code,
       CASE WHEN regexp_full_match(trim(trade_date, ' '),
           '(?s)(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T].*)?')
       THEN try_strptime(left(translate(trim(trade_date, ' '), '-/', ''), 8), '%Y%m%d')::DATE END
           AS trade_date,
       CASE WHEN regexp_full_match(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$'),
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       AND isfinite(try_cast(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$') AS DOUBLE))
       THEN try_cast(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$') AS DOUBLE) END AS '\0',
       list_count([open, high, low, close, pre_close, vol, amount]) AS filled_fields
FROM scan_csv_bars
