SELECT * FROM good_bars
WHERE ingest_ts < TIMESTAMPTZ '2026-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_ts DESC, bar_id DESC) = 1
