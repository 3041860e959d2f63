WITH elements AS (
    SELECT response_id, api_name, ts_code, fetched_at, fields,
           generate_subscripts(items, 1)::INT AS item_no, unnest(items) ->> '$[*]' AS item
    FROM response_parts
), texts AS (
    SELECT response_id, item_no, api_name, ts_code, fetched_at,
           item[list_position(fields, 'trade_date')] AS trade_date,
           item[list_position(fields, 'open')] AS open,
           item[list_position(fields, 'high')] AS high,
           item[list_position(fields, 'low')] AS low,
           item[list_position(fields, 'close')] AS close,
           item[list_position(fields, 'pre_close')] AS pre_close,
           item[list_position(fields, 'vol')] AS vol,
           item[list_position(fields, 'amount')] AS amount
    FROM elements
)
SELECT response_id, item_no, api_name, ts_code, fetched_at,
       CASE WHEN regexp_full_match(trim(trade_date, ' '),
           '(?s)(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T].*)?')
       THEN try_strptime(left(translate(trim(trade_date, ' '), '-/', ''), 8), '%Y%m%d')::DATE END
           AS trade_date,
       CASE WHEN regexp_full_match(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$'),
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
       AND isfinite(try_cast(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$') AS DOUBLE))
       THEN try_cast(COLUMNS('^(open|high|low|close|pre_close|vol|amount)$') AS DOUBLE) END AS '\0'
FROM texts
