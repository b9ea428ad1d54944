SELECT * FROM good_bars
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY ingest_ts DESC, bar_id DESC) = 1
