SELECT * FROM csv_records
WHERE close > 0 AND trade_date IS NOT NULL AND volume IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY ingest_ts DESC, source_file DESC, close DESC, volume DESC,
             open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST
) = 1
