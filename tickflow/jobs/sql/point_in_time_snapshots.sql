WITH known AS (
    SELECT as_of, symbol, trade_date, close
    FROM (SELECT DATE '2026-01-05' + 7 * week::INT AS as_of FROM range(12) AS weeks(week))
    JOIN good_bars ON (ingest_ts AT TIME ZONE 'UTC')::DATE < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, symbol, trade_date ORDER BY ingest_ts DESC, bar_id DESC) = 1
)
SELECT as_of, symbol, count(*) AS n_bars, max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close,
       list_avg(list(close ORDER BY trade_date DESC)[:30]) AS ma_30d
FROM known
GROUP BY ALL
