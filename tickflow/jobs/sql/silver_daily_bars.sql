SELECT symbol, trade_date, open, high, low, close, volume, source_file, ingest_ts,
       TIMESTAMPTZ '2026-03-20 00:00:00+00' AS processed_timestamp
FROM json_bars
