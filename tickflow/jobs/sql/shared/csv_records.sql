SELECT 'batch' AS feed, source_file, symbol, ingest_ts, ingest_date,
       CASE WHEN regexp_full_match(date, ' *\d{4}-\d\d-\d\d *') THEN TRY_CAST(trim(date) AS DATE) END AS trade_date,
       CASE WHEN regexp_full_match(COLUMNS('^(open|high|low|close)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(trim(COLUMNS('^(open|high|low|close)$')) AS DECIMAL(18, 4)) END AS '\1',
       CASE WHEN regexp_full_match(volume, ' *[+-]?\d+ *') THEN TRY_CAST(trim(volume) AS BIGINT) END AS volume
FROM csv_lines
