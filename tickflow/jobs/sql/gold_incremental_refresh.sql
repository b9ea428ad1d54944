WITH stored AS (
    SELECT symbol, trade_date, close,
           sum(close) OVER short AS sum_7d, count(*) OVER short AS n_7d, avg(close) OVER short AS ma_7d,
           sum(close) OVER long AS sum_30d, count(*) OVER long AS n_30d, avg(close) OVER long AS ma_30d
    FROM february_bars
    WINDOW short AS (PARTITION BY symbol ORDER BY trade_date ROWS 6 PRECEDING),
           long AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING)
)
SELECT symbol, trade_date, CASE WHEN stored.close IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       fresh.close, fresh.ma_7d, fresh.ma_30d, stored.ma_7d AS old_ma_7d, stored.ma_30d AS old_ma_30d
FROM bar_averages AS fresh
LEFT JOIN stored USING (symbol, trade_date)
WHERE stored.close IS DISTINCT FROM fresh.close
   OR stored.sum_7d * fresh.n_7d <> fresh.sum_7d * stored.n_7d
   OR stored.sum_30d * fresh.n_30d <> fresh.sum_30d * stored.n_30d
