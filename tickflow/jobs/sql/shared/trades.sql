SELECT DISTINCT *,
       (event_ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       epoch_us(ingest_ts) - epoch_us(event_ts) AS delay_us
FROM ticks
WHERE price > 0 AND symbol IS NOT NULL AND event_ts IS NOT NULL AND volume IS NOT NULL
