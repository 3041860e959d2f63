SELECT fetch_day, count(*) AS n_rows, count(*) - count(trade_date) AS bad_date_rows,
       count(*) FILTER (list_count(numbers) < 7) AS missing_rows,
       count(*) FILTER (list_min(numbers) <= 0) AS non_positive_rows,
       count(*) FILTER (trade_date < fetch_day) AS late_rows,
       max(fetch_day - trade_date)::INT AS max_delay_days
FROM (SELECT trade_date, fetched_at::DATE AS fetch_day,
             [open, high, low, close, pre_close, vol, amount] AS numbers
      FROM typed_rows)
GROUP BY fetch_day
