WITH RECURSIVE payloads AS (
    SELECT 'stocks' AS feed, source_file AS id, ingest_date, body AS document FROM json_files
    UNION ALL SELECT 'api', snapshot_id::VARCHAR, ingest_date, document FROM quote_records
    UNION ALL SELECT 'streaming', message_id::VARCHAR, ingest_date, document FROM event_records
),
members AS (
    SELECT feed, id, ingest_date, []::VARCHAR[] AS keys, document AS value FROM payloads WHERE document IS NOT NULL
    UNION ALL
    SELECT feed, id, ingest_date,
           list_append(keys, CASE WHEN keys = ['Time Series (Daily)'] THEN '*' ELSE key END), child
    FROM (
        SELECT *, unnest(json_keys(value)) AS key, unnest(json_extract(value, '$.*')) AS child
        FROM members
        WHERE json_type(value) = 'OBJECT'
    )
),
counted AS (
    SELECT feed, ingest_date, array_to_string(keys, '/') AS field_path,
           CASE coalesce(json_type(value), 'NULL')
               WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
           END AS json_type,
           count(DISTINCT id) AS n_documents
    FROM members
    WHERE len(keys) > 0
    GROUP BY ALL
)
SELECT *, min(ingest_date) OVER (PARTITION BY feed, field_path, json_type) AS first_seen FROM counted
