SELECT file_id, ts_code,
       CASE WHEN missing_columns <> '' THEN 'missing_columns'
            WHEN bad_dates > 0 THEN 'bad_date' ELSE 'ok' END AS status,
       missing_columns, data_lines, bad_dates
FROM (SELECT file_id, h.ts_code,
             coalesce(array_to_string(list_filter(
                 ['trade_date', 'open', 'high', 'low', 'close', 'pre_close', 'vol', 'amount'],
                 lambda name: NOT list_contains(header, name)), ','), '') AS missing_columns,
             count(line_no) AS data_lines, count(line_no) - count(trade_date) AS bad_dates
      FROM export_headers h LEFT JOIN typed_lines USING (file_id)
      GROUP BY file_id, h.ts_code, header)
