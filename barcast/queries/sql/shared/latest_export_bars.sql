SELECT b.*
FROM import_csv_bars b JOIN csv_files USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY b.ts_code, trade_date ORDER BY received_at DESC, file_id DESC) = 1
