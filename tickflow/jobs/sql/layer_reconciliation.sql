WITH winners AS (
    SELECT 'stocks' AS feed, ingest_date, count(*) AS n FROM json_bars GROUP BY ALL
    UNION ALL SELECT 'batch', ingest_date, count(*) FROM csv_bars GROUP BY ALL
    UNION ALL SELECT 'api', ingest_date, count(*) FROM clean_quotes GROUP BY ALL
    UNION ALL SELECT 'streaming', ingest_date, count(*) FROM clean_events GROUP BY ALL
),
totals AS (
    SELECT feed, ingest_date, count(*) AS n_records,
           count(*) FILTER (price > 0 AND volume IS NOT NULL AND symbol IS NOT NULL AND has_time AND has_seq) AS n_valid
    FROM all_records
    GROUP BY ALL
)
SELECT feed, ingest_date, n_records, n_records - n_valid AS n_quarantined,
       n_valid - coalesce(n, 0) AS n_superseded, coalesce(n, 0) AS n_kept
FROM totals
LEFT JOIN winners USING (feed, ingest_date)
