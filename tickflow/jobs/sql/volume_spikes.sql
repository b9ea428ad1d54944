SELECT symbol, trade_date, volume, avg(volume) OVER earlier AS avg_volume, volume / avg_volume AS volume_ratio, daily_return
FROM bar_returns
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY bar_no > 30 AND sum(volume) OVER earlier > 0 AND volume::HUGEINT * 10 > sum(volume) OVER earlier
