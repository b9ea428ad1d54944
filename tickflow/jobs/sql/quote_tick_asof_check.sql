SELECT quote.symbol, quote.event_ts, quote.price, trade.seq AS tick_seq, trade.event_ts AS tick_ts,
       trade.price AS tick_price, (quote.price - trade.price)::DECIMAL(18, 4) AS price_diff
FROM clean_quotes AS quote
LEFT JOIN trades AS trade
    ON trade.symbol = quote.symbol AND epoch_us(quote.event_ts) - epoch_us(trade.event_ts) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY quote.symbol, quote.event_ts ORDER BY trade.event_ts DESC, trade.seq DESC) = 1
