WITH days AS (
    SELECT symbol, trade_date, count(*) AS n_ticks,
           count(*) FILTER (delay_us > 600000000) AS n_late, count(*) FILTER (delay_us < -600000000) AS n_early,
           (sum(volume) FILTER (abs(delay_us) > 600000000))::BIGINT AS missed_volume,
           list(price ORDER BY event_ts, seq) AS every,
           list(price ORDER BY event_ts, seq) FILTER (abs(delay_us) <= 600000000) AS timely
    FROM trades
    GROUP BY ALL
)
SELECT * EXCLUDE (every, timely), every[-1] AS close, timely[-1] AS stream_close,
       [every[1], every[-1], list_max(every), list_min(every)]
           IS DISTINCT FROM [timely[1], timely[-1], list_max(timely), list_min(timely)] AS prices_changed
FROM days
WHERE n_late + n_early > 0
