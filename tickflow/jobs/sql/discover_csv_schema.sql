WITH headed AS (
    SELECT ingest_date, column_name, count(*) AS n_files
    FROM (SELECT ingest_date, unnest(list_distinct(header)) AS column_name FROM csv_files)
    WHERE column_name <> ''
    GROUP BY ALL
),
kinds AS (
    SELECT ingest_date, column_name, sound[list_position(header, column_name)] AS cell,
           CASE
               WHEN trim(cell, ' ') = '' THEN 'missing'
               WHEN CASE WHEN regexp_full_match(cell, ' *[+-]?\d+ *') THEN TRY_CAST(trim(cell) AS BIGINT) END IS NOT NULL THEN 'whole'
               WHEN CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN TRY_CAST(trim(cell) AS DECIMAL(18, 4)) END IS NOT NULL THEN 'decimal'
               WHEN CASE WHEN regexp_full_match(cell, ' *\d{4}-\d\d-\d\d *') THEN TRY_CAST(trim(cell) AS DATE) END IS NOT NULL THEN 'date'
               ELSE 'text'
           END AS kind
    FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_lines WHERE sound IS NOT NULL)
)
SELECT ingest_date, column_name, n_files,
       count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'whole') AS n_whole,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'date') AS n_date,
       count(*) FILTER (kind = 'text') AS n_text,
       CASE greatest(n_whole, n_decimal, n_date, n_text)
           WHEN n_text THEN 'string' WHEN n_date THEN 'date' WHEN n_decimal THEN 'decimal' ELSE 'bigint'
       END AS usual_type
FROM headed
LEFT JOIN kinds USING (ingest_date, column_name)
GROUP BY ingest_date, column_name, n_files
