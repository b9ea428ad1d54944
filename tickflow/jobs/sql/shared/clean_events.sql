SELECT * FROM event_records
WHERE price > 0 AND symbol IS NOT NULL AND event_ts IS NOT NULL AND seq IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, event_ts, seq ORDER BY ingest_ts DESC, message_id DESC) = 1
