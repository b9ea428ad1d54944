SELECT symbol, period, period_start, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_days,
       first(open ORDER BY trade_date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY trade_date) AS close, sum(volume)::BIGINT AS volume
FROM bar_periods
GROUP BY ALL
