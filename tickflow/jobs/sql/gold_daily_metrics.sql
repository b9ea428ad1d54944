SELECT symbol, trade_date, open, high, low, close, volume, daily_return,
       (high::DOUBLE - low::DOUBLE) / close AS range_pct,
       stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING) AS rolling_volatility
FROM bar_returns
