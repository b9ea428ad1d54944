SELECT a.symbol AS symbol, b.symbol AS peer, count(*) AS n_days, corr(a.daily_return, b.daily_return) AS correlation
FROM stock_returns AS a
JOIN stock_returns AS b ON a.trade_date = b.trade_date AND a.symbol <> b.symbol
GROUP BY ALL
HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
