SELECT bar_id, raw_date, trade_date IS NOT NULL AS is_valid, trade_date,
       strftime(trade_date, '%Y%m%d') AS date_key
FROM typed_rows
