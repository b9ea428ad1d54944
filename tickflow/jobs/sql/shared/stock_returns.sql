SELECT symbol, trade_date, daily_return FROM bar_returns WHERE daily_return IS NOT NULL
