WITH aged AS (
    SELECT *, max(bar_no) OVER (PARTITION BY symbol) - bar_no AS bars_ago,
           max(trade_date) OVER (PARTITION BY symbol) - trade_date AS days_ago
    FROM bar_returns
)
SELECT symbol, company, market_code, max(trade_date) AS last_date,
       max(close) FILTER (bars_ago = 0) AS last_close, max(daily_return) FILTER (bars_ago = 0) AS daily_return,
       avg(close) FILTER (bars_ago < 7) AS ma_7d, avg(close) FILTER (bars_ago < 30) AS ma_30d,
       avg(volume) FILTER (bars_ago < 30) AS avg_volume_30d,
       max(close) FILTER (days_ago < 364) AS high_52w, min(close) FILTER (days_ago < 364) AS low_52w
FROM listings
LEFT JOIN aged USING (symbol)
GROUP BY symbol, company, market_code
