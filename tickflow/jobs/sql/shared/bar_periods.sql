SELECT *, date_trunc(period, trade_date)::DATE AS period_start
FROM bar_returns, unnest(['week', 'month', 'quarter', 'year']) AS names(period)
