SELECT path AS source_file,
       name.symbol AS symbol,
       try_strptime(name.stamp, '%Y%m%d_%H%M%S') AT TIME ZONE 'UTC' AS ingest_ts,
       try_strptime(name.stamp, '%Y%m%d_%H%M%S')::DATE AS ingest_date,
       list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '') AS lines,
       list_transform(lines, lambda line: list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       )) AS cells,
       cells[1] AS header
FROM (
    SELECT *, regexp_extract(path, '^batch/([^/]+)_(\d{8}_\d{6})\.csv$', ['symbol', 'stamp']) AS name
    FROM history_files
)
WHERE ingest_ts IS NOT NULL
