SELECT api_name, ts_code, trade_date, open, high, low, close, pre_close, vol, amount, response_id
FROM accepted_items
QUALIFY row_number() OVER (
    PARTITION BY api_name, ts_code, trade_date
    ORDER BY response_id, item_no) = 1
