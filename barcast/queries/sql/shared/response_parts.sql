SELECT *,
       coalesce(CASE WHEN json_type(doc, '$.code') IN ('BIGINT', 'UBIGINT')
           THEN try_cast(doc ->> '$.code' AS BIGINT) END, -1) AS code,
       CASE WHEN json_type(doc, '$.msg') = 'VARCHAR' THEN doc ->> '$.msg' END AS msg,
       doc ->> '$.data.fields[*]' AS fields,
       json_extract(doc, '$.data.items[*]') AS items
FROM (SELECT DISTINCT response_id, api_name, ts_code, fetched_at, http_status,
             CASE WHEN json_valid(body) THEN body END AS doc
      FROM api_responses)
