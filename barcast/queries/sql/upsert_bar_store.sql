SELECT ts_code, trade_date,
       if(file_id IS NULL, s.open, c.open) AS open,
       if(file_id IS NULL, s.high, c.high) AS high,
       if(file_id IS NULL, s.low, c.low) AS low,
       if(file_id IS NULL, s.close, c.close) AS close,
       if(file_id IS NULL, s.pre_close, c.pre_close) AS pre_close,
       if(file_id IS NULL, s.vol, c.vol) AS vol,
       if(file_id IS NULL, s.amount, c.amount) AS amount,
       file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN bar_id IS NULL THEN 'inserted'
            WHEN [s.open, s.high, s.low, s.close, s.pre_close, s.vol, s.amount] IS NOT DISTINCT FROM
                 [c.open, c.high, c.low, c.close, c.pre_close, c.vol, c.amount] THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM normalize_bars s FULL JOIN latest_export_bars c USING (ts_code, trade_date)
