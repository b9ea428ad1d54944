SELECT symbol, (event_ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       first(price ORDER BY event_ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_ts, seq) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_events
FROM clean_events
GROUP BY ALL
