SELECT symbol, trade_date, count(*) AS n_ticks, last(price ORDER BY event_ts, seq) AS last_price, close AS bar_close,
       (last_price - close)::DECIMAL(18, 4) AS close_diff,
       CASE WHEN low IS NOT NULL AND high IS NOT NULL THEN count(*) FILTER (price < low OR price > high) END AS n_outside
FROM local_trades
LEFT JOIN bars USING (symbol, trade_date)
GROUP BY symbol, trade_date, close, low, high
