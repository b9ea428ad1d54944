SELECT path AS source_file,
       name.symbol AS symbol,
       try_strptime(name.stamp, '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS ingest_ts,
       TRY_CAST(name.folder AS DATE) AS ingest_date,
       content,
       CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content::JSON END END AS body
FROM (
    SELECT *, regexp_extract(path, '^stocks/ingest_date=(\d{4}-\d\d-\d\d)/([^/]+)_(\d{8}_\d{6})\.json$',
                             ['folder', 'symbol', 'stamp']) AS name
    FROM landed_files
)
WHERE ingest_ts IS NOT NULL AND ingest_date IS NOT NULL
