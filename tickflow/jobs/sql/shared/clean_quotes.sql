SELECT * FROM quote_records
WHERE price > 0 AND symbol IS NOT NULL AND event_ts IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, event_ts ORDER BY ingest_ts DESC, snapshot_id DESC) = 1
