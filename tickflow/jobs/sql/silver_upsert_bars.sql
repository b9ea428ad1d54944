SELECT symbol, trade_date, bars.open, bars.high, bars.low, bars.close, bars.volume, bars.bar_id, bars.ingest_ts,
       CASE
           WHEN stored.bar_id IS NULL THEN 'inserted'
           WHEN (bars.open, bars.high, bars.low, bars.close, bars.volume)
                IS DISTINCT FROM (stored.open, stored.high, stored.low, stored.close, stored.volume) THEN 'updated'
           ELSE 'unchanged'
       END AS change
FROM bars
LEFT JOIN february_bars AS stored USING (symbol, trade_date)
