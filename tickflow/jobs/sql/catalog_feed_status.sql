SELECT feed, symbol, coalesce(n_silver, 0) AS n_silver, coalesce(n_quarantined, 0) AS n_quarantined,
       first_date, last_date, last_ingest_ts, coalesce(n_live_bars, 0) AS n_live_bars, live_close
FROM (
    SELECT feed, symbol, count(*) AS n_silver, min(day) AS first_date, max(day) AS last_date, max(ingest_ts) AS last_ingest_ts
    FROM (
        SELECT 'stocks' AS feed, symbol, trade_date AS day, ingest_ts FROM json_bars
        UNION ALL SELECT 'batch', symbol, trade_date, ingest_ts FROM csv_bars
        UNION ALL SELECT 'api', symbol, event_ts::DATE, ingest_ts FROM clean_quotes
        UNION ALL SELECT 'streaming', symbol, event_ts::DATE, ingest_ts FROM clean_events
    )
    GROUP BY ALL
)
FULL JOIN (
    SELECT feed, coalesce(symbol, '') AS symbol, count(*) AS n_quarantined
    FROM all_records
    WHERE NOT coalesce(price > 0 AND volume IS NOT NULL AND symbol IS NOT NULL AND has_time AND has_seq, false)
    GROUP BY 1, 2
) USING (feed, symbol)
LEFT JOIN (
    SELECT 'api' AS feed, symbol, count(*) AS n_live_bars, arg_max(close, trade_date) AS live_close FROM quote_bars GROUP BY ALL
    UNION ALL SELECT 'streaming', symbol, count(*), arg_max(close, trade_date) FROM event_bars GROUP BY ALL
) USING (feed, symbol)
