SELECT trade_date, CASE WHEN daily_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER (PARTITION BY trade_date, side ORDER BY abs(round(daily_return, 10)) DESC, symbol))::INT AS place,
       symbol, close, daily_return, previous_date
FROM bar_returns
WHERE daily_return <> 0
QUALIFY place <= 10
