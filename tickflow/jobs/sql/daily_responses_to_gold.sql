WITH accepted AS (
    SELECT symbol, date_trunc('second', requested_at) AS fetched_at, payload::JSON AS body
    FROM daily_replies
    WHERE status = 'ok'
),
records AS (
    SELECT symbol, fetched_at,
           CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') THEN TRY_CAST(trim(date) AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(COLUMNS('^(open|high|low|close)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(COLUMNS('^(open|high|low|close)$')) AS DECIMAL(18, 4)) END AS '\1',
           CASE WHEN regexp_full_match(volume, ' *[+-]?\d+ *') THEN TRY_CAST(trim(volume) AS BIGINT) END AS volume
    FROM (
        SELECT symbol, fetched_at, key AS date,
               entry ->> 'open' AS open, entry ->> 'high' AS high, entry ->> 'low' AS low,
               entry ->> 'close' AS close, entry ->> 'volume' AS volume
        FROM (
            SELECT symbol, fetched_at,
                   unnest(json_keys(body, '/Time Series (Daily)')) AS key,
                   unnest(json_extract(body, '$."Time Series (Daily)".*')) AS entry
            FROM accepted
        )
    )
),
winners AS (
    SELECT * FROM records
    WHERE close > 0 AND trade_date IS NOT NULL AND volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, close DESC, volume DESC) = 1
)
SELECT symbol, trade_date, close, volume,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING) AS ma_7d,
       avg(close) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING) AS ma_30d
FROM winners
