SELECT *,
       close::DOUBLE / lag(close) OVER by_day - 1 AS daily_return,
       lag(trade_date) OVER by_day AS previous_date,
       row_number() OVER by_day AS bar_no
FROM bars
WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
