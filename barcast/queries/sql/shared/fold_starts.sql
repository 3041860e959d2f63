SELECT k::INT AS fold, 252 + 63 * (k - 1) AS s
FROM range(1, 6) numbers(k)
