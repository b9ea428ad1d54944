SELECT symbol_a, symbol_b, count(trade_date) AS n_days, min(trade_date) AS first_date, max(trade_date) AS last_date,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM wanted_pairs
LEFT JOIN pair_days USING (symbol_a, symbol_b)
GROUP BY ALL
