SELECT ts_code, nullif(index_code, '') AS index_code,
       coalesce(CASE WHEN regexp_full_match(trim(start_date, ' '),
               '(?s)(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T].*)?')
           THEN try_strptime(left(translate(trim(start_date, ' '), '-/', ''), 8), '%Y%m%d')::DATE
           END, DATE '2018-01-01') AS start_date,
       coalesce(CASE WHEN regexp_full_match(trim(end_date, ' '),
               '(?s)(\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d)([ T].*)?')
           THEN try_strptime(left(translate(trim(end_date, ' '), '-/', ''), 8), '%Y%m%d')::DATE
           END, DATE '2026-03-01') AS end_date
FROM watchlist
