SELECT *, row_number() OVER w - 1 AS row_idx, count(*) OVER (PARTITION BY ts_code) AS n_rows
FROM feature_table
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
