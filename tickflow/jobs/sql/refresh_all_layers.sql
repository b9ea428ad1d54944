WITH days AS (
    SELECT symbol, trade_date, feed, close, volume,
           close::DOUBLE / lag(close) OVER by_day - 1 AS daily_return,
           avg(close) OVER (by_day ROWS 6 PRECEDING) AS ma_7d,
           avg(close) OVER (by_day ROWS 29 PRECEDING) AS ma_30d,
           date_trunc('month', trade_date) AS month
    FROM unified_bars
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
),
months AS (
    SELECT symbol, month, stddev_samp(daily_return) AS month_stddev_return,
           arg_max(close, trade_date)::DOUBLE / arg_min(close, trade_date) - 1 AS month_return,
           rank() OVER (PARTITION BY month ORDER BY round(month_return, 10) DESC) AS month_rank
    FROM days
    GROUP BY symbol, month
)
SELECT * EXCLUDE (month) FROM days JOIN months USING (symbol, month)
