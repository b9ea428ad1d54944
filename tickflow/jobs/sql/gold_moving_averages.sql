SELECT symbol, trade_date, close, ma_7d, n_7d, ma_30d, n_30d FROM bar_averages
