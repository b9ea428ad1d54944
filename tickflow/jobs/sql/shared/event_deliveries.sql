SELECT message_id, shard_no, enqueued_at AS ingest_ts, (enqueued_at AT TIME ZONE 'UTC')::DATE AS ingest_date, body, document,
       CASE WHEN json_type(document, 'symbol') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
            THEN nullif(trim(document ->> 'symbol', ' '), '') END AS symbol,
       CASE WHEN regexp_full_match(ts, ' *\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d) *')
            THEN TRY_CAST(trim(ts) AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN regexp_full_match(number, ' *[+-]?\d+ *') THEN TRY_CAST(trim(number) AS BIGINT) END AS seq,
       CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN TRY_CAST(trim(amount) AS DECIMAL(18, 4)) END AS price,
       CASE WHEN regexp_full_match(size, ' *[+-]?\d+ *') THEN TRY_CAST(trim(size) AS BIGINT) END AS volume
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document,
           document ->> 'ts' AS ts, document ->> 'seq' AS number,
           document ->> 'price' AS amount, document ->> 'volume' AS size
    FROM broker_messages
)
