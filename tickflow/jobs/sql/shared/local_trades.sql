SELECT seq, symbol, event_ts, price, volume,
       coalesce(zones.name, 'UTC') AS time_zone,
       (event_ts AT TIME ZONE coalesce(zones.name, 'UTC'))::DATE AS trade_date
FROM trades
LEFT JOIN listings USING (symbol)
LEFT JOIN markets USING (market_code)
LEFT JOIN pg_timezone_names() AS zones ON zones.name = markets.time_zone
