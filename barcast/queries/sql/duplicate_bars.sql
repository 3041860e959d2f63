SELECT ts_code, trade_date, count(*) AS copies,
       count(DISTINCT [open, high, low, close, pre_close, vol, amount]) AS versions,
       min(bar_id) AS kept_bar_id, min(close) AS min_close, max(close) AS max_close
FROM typed_rows
WHERE trade_date IS NOT NULL
GROUP BY ts_code, trade_date
HAVING count(*) > 1
