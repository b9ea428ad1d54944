SELECT symbol, period, period_start, count(*) AS n_days, stddev_samp(close) AS stddev_close,
       stddev_samp(daily_return) AS stddev_return, avg(volume) AS avg_volume
FROM bar_periods
GROUP BY ALL
