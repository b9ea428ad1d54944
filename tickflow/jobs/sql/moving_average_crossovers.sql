SELECT symbol, trade_date, CASE WHEN sum_7d * 30 > sum_30d * 7 THEN 'up' ELSE 'down' END AS direction,
       close, ma_7d, ma_30d
FROM bar_averages
WHERE n_30d = 30 AND sum_7d * 30 <> sum_30d * 7
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
