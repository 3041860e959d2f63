SELECT *
FROM normalize_bars
JOIN (SELECT ts_code, trade_date, count(*) AS copies FROM typed_rows GROUP BY ALL)
    USING (ts_code, trade_date)
