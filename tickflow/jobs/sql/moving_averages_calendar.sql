SELECT symbol, trade_date, close,
       avg(close) OVER short AS ma_7d, (count(*) OVER short)::INT AS n_7d,
       avg(close) OVER long AS ma_30d, (count(*) OVER long)::INT AS n_30d
FROM bars
WINDOW short AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 29 DAYS PRECEDING)
