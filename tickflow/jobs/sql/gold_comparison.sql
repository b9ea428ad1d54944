SELECT *,
       rank() OVER (PARTITION BY period, period_start ORDER BY round(period_return, 10) DESC) AS return_rank,
       count(*) OVER (PARTITION BY period, period_start) AS n_symbols
FROM (
    SELECT symbol, period, period_start,
           arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close,
           last_close::DOUBLE / first_close - 1 AS period_return
    FROM bar_periods
    GROUP BY symbol, period, period_start
)
