SELECT ts_code, trade_date, row_number() OVER w - 1 AS row_idx, if(has_index, 44, 43) AS n_features,
       f.* EXCLUDE (ts_code, trade_date, row_idx, n_rows, target_next_close, target_next_return),
       index_return_1, target_next_close AS label
FROM full_rows f
JOIN (SELECT ts_code, trade_date, index_return_1,
             coalesce(index_code IN (SELECT index_code FROM index_returns), false) AS has_index
      FROM join_index_returns) USING (ts_code, trade_date)
WHERE NOT has_index OR index_return_1 IS NOT NULL
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
