SELECT symbol, trade_date,
       CASE WHEN new.source_file IS NULL THEN 'removed'
            WHEN new.source_file <> old.source_file THEN 'replaced' ELSE 'kept' END AS change,
       new.close, new.volume, new.source_file, ma_7d, ma_30d
FROM json_bars AS old
LEFT JOIN (
    SELECT *, avg(close) OVER (by_day ROWS 6 PRECEDING) AS ma_7d, avg(close) OVER (by_day ROWS 29 PRECEDING) AS ma_30d
    FROM (
        SELECT * FROM json_records
        WHERE close > 0 AND trade_date IS NOT NULL AND volume IS NOT NULL AND ingest_date <> DATE '2026-03-16'
        QUALIFY row_number() OVER (
            PARTITION BY symbol, trade_date ORDER BY ingest_ts DESC, source_file DESC, close DESC, volume DESC
        ) = 1
    )
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
) AS new USING (symbol, trade_date)
