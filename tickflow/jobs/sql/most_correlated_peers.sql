SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer))::INT AS peer_rank,
       peer, n_days, correlation
FROM all_correlations
QUALIFY peer_rank <= 5
