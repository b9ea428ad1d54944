SELECT feed, ingest_date, symbol, close AS price, volume, trade_date IS NOT NULL AS has_time, true AS has_seq
FROM json_records
UNION ALL SELECT feed, ingest_date, symbol, close, volume, trade_date IS NOT NULL, true FROM csv_records
UNION ALL SELECT 'api', ingest_date, symbol, price, volume, event_ts IS NOT NULL, true FROM quote_records
UNION ALL SELECT 'streaming', ingest_date, symbol, price, volume, event_ts IS NOT NULL, seq IS NOT NULL FROM event_records
