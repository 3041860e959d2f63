SELECT ts_code, trade_date,
       coalesce(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR pre_close <= 0
           OR vol <= 0 OR amount <= 0, false) AS non_positive,
       coalesce(abs(return_1 - prior_mean) > 3 * prior_std, false) AS is_outlier,
       return_1, prior_mean, prior_std
FROM (SELECT *,
             CASE WHEN count(return_1) OVER w = 20 THEN avg(return_1) OVER w END AS prior_mean,
             CASE WHEN count(return_1) OVER w = 20 THEN stddev(return_1) OVER w END AS prior_std
      FROM bar_returns
      WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
WHERE non_positive OR is_outlier
