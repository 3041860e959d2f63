SELECT ts_code, trade_date, open, high, low, close, pre_close, vol, amount, bar_id
FROM typed_rows
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY bar_id) = 1
