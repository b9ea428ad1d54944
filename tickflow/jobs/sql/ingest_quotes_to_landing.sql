SELECT request_id, symbol, status,
       CASE WHEN status = 'ok' THEN date_trunc('second', requested_at) END AS ingest_ts,
       CASE WHEN status = 'ok' THEN (requested_at AT TIME ZONE 'UTC')::DATE END AS ingest_date,
       CASE WHEN status = 'ok' THEN payload END AS payload
FROM replies
WHERE endpoint = 'GLOBAL_QUOTE'
