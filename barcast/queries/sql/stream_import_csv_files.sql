SELECT ts_code, n_files, rejected_files, count(trade_date) AS n_bars,
       min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(close ORDER BY trade_date) AS last_close
FROM (SELECT ts_code, count(*) AS n_files, count(*) FILTER (status <> 'ok') AS rejected_files
      FROM validate_csv_files GROUP BY ts_code)
LEFT JOIN latest_export_bars USING (ts_code)
GROUP BY ALL
