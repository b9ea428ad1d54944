SELECT symbol, content,
       CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN json_keys(content) END END AS keys,
       CASE WHEN list_contains(keys, 'Error Message') THEN 'api_error'
            WHEN list_contains(keys, 'Note') THEN 'rate_limited'
            WHEN list_contains(header, 'date') AND list_contains(header, 'close') THEN 'ok'
            ELSE 'bad_payload' END AS status,
       CASE WHEN status = 'ok' THEN len(lines) - 1 END AS n_records,
       CASE WHEN status = 'ok' THEN len(list_filter(cells, lambda fields: len(fields) <> len(header))) END AS n_corrupt
FROM csv_files
JOIN history_files ON path = source_file
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ingest_ts DESC) = 1
