SELECT symbol, (event_ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       first(price ORDER BY event_ts) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY event_ts) AS close, last(volume ORDER BY event_ts) AS volume, count(*) AS n_quotes
FROM clean_quotes
GROUP BY ALL
