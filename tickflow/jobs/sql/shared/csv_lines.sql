SELECT source_file, symbol, ingest_ts, ingest_date, header,
       CASE WHEN len(fields) = len(header) THEN fields END AS sound,
       nullif(sound[list_position(header, 'date')], '') AS date,
       nullif(sound[list_position(header, 'open')], '') AS open,
       nullif(sound[list_position(header, 'high')], '') AS high,
       nullif(sound[list_position(header, 'low')], '') AS low,
       nullif(sound[list_position(header, 'close')], '') AS close,
       nullif(sound[list_position(header, 'volume')], '') AS volume,
       CASE WHEN len(fields) <> len(header) THEN line END AS corrupt_line
FROM (
    SELECT source_file, symbol, ingest_ts, ingest_date, header, unnest(lines[2:]) AS line, unnest(cells[2:]) AS fields
    FROM csv_files
)
