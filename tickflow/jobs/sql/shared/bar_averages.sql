SELECT symbol, trade_date, close,
       sum(close) OVER short AS sum_7d, (count(*) OVER short)::INT AS n_7d, avg(close) OVER short AS ma_7d,
       sum(close) OVER long AS sum_30d, (count(*) OVER long)::INT AS n_30d, avg(close) OVER long AS ma_30d
FROM bars
WINDOW short AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING)
