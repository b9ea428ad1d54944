WITH fetches AS (
    SELECT * FROM good_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date, ingest_ts ORDER BY bar_id DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER in_order AS fetch_no, count(*) OVER (PARTITION BY symbol, trade_date) AS n_all
    FROM fetches
    WINDOW in_order AS (PARTITION BY symbol, trade_date ORDER BY ingest_ts)
    QUALIFY (open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume)) OVER in_order
)
SELECT symbol, trade_date, (row_number() OVER in_order)::INT AS version_no, open, high, low, close, volume,
       ingest_ts AS valid_from, lead(ingest_ts) OVER in_order AS valid_to,
       coalesce(lead(fetch_no) OVER in_order, n_all + 1) - fetch_no AS n_fetches
FROM marked
WINDOW in_order AS (PARTITION BY symbol, trade_date ORDER BY ingest_ts)
