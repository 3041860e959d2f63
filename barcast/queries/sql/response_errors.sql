SELECT response_id, api_name, ts_code, reason,
       CASE WHEN reason = 'api' THEN code END AS code,
       CASE WHEN reason = 'api' THEN coalesce(msg, 'Unknown error') END AS msg
FROM (SELECT *,
             CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http'
                  WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'json'
                  WHEN code <> 0 THEN 'api'
                  WHEN len(items) > 0 AND NOT list_has_all(fields,
                      ['trade_date', 'open', 'high', 'low', 'close', 'pre_close', 'vol', 'amount'])
                      THEN 'missing_columns'
                  WHEN response_id IN
                      (SELECT response_id FROM response_items WHERE trade_date IS NULL)
                      THEN 'bad_date' END AS reason
      FROM response_parts)
WHERE reason IS NOT NULL
