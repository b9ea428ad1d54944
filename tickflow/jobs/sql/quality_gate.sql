SELECT feed, (ingest_ts AT TIME ZONE 'UTC')::DATE AS ingest_date, count(*) AS n_rows,
       count(*) FILTER ((close > 0) IS NOT TRUE) AS n_bad_price,
       count(*) FILTER (volume IS NULL) AS n_no_volume,
       count(*) FILTER (symbol IS NULL) AS n_no_symbol,
       count(*) FILTER ((close > 0) IS NOT TRUE OR volume IS NULL OR symbol IS NULL) AS n_failed,
       n_failed * 100 <= n_rows * 3 AS accepted,
       CASE WHEN accepted THEN n_rows - n_failed ELSE 0 END AS n_written
FROM daily_bars
GROUP BY feed, ingest_date
