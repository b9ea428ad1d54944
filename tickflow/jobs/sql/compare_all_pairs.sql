SELECT symbol AS symbol_a, peer AS symbol_b, n_days, correlation
FROM all_correlations
WHERE symbol < peer AND abs(correlation) >= 0.5
