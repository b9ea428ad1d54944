SELECT *,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING) AS ma_7d,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING) AS ma_30d
FROM (
    SELECT symbol, trade_date,
           first(price ORDER BY event_ts, seq) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY event_ts, seq) AS close, sum(trade.volume)::BIGINT AS volume, count(*) AS n_ticks,
           CASE WHEN sum(trade.volume) > 0 THEN sum(price::DOUBLE * trade.volume) / sum(trade.volume) END AS vwap
    FROM trades AS trade
    GROUP BY symbol, trade_date
)
