SELECT symbol, event_ts, price, volume, snapshot_id, ingest_ts,
       TIMESTAMPTZ '2026-03-20 00:00:00+00' AS processed_timestamp
FROM clean_quotes
