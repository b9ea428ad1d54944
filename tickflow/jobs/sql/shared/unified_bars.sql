SELECT * EXCLUDE (place), (count(*) OVER (PARTITION BY symbol, trade_date))::INT AS n_feeds
FROM (
    SELECT 1 AS place, symbol, trade_date, 'stocks' AS feed, open, high, low, close, volume FROM json_bars
    UNION ALL SELECT 2, symbol, trade_date, 'batch', open, high, low, close, volume FROM csv_bars
    UNION ALL SELECT 3, symbol, trade_date, 'streaming', open, high, low, close, volume FROM event_bars
    UNION ALL SELECT 4, symbol, trade_date, 'api', open, high, low, close, volume FROM quote_bars
)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY place) = 1
