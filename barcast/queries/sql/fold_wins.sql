SELECT run_id, ts_code, metric, model, rival, count(is_tie) AS folds,
       count(*) FILTER (NOT is_tie AND is_lower) AS wins, count(*) FILTER (is_tie) AS ties,
       count(*) FILTER (NOT is_tie AND NOT is_lower) AS losses
FROM (SELECT run_id, ts_code, metric, a.model, b.model AS rival, a.x < b.x AS is_lower,
             abs(a.x - b.x) <= 1e-9 * greatest(a.x, b.x) AS is_tie
      FROM fold_values a JOIN fold_values b USING (run_id, ts_code, fold, metric)
      WHERE a.model <> b.model)
GROUP BY ALL
