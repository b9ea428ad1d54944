SELECT symbol_a, symbol_b, a.trade_date, a.daily_return AS x, b.daily_return AS y
FROM wanted_pairs
JOIN stock_returns AS a ON a.symbol = symbol_a
JOIN stock_returns AS b ON b.symbol = symbol_b AND b.trade_date = a.trade_date
