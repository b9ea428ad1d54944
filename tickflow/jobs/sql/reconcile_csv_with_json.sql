WITH overlap AS (
    SELECT symbol, greatest(a.first_day, b.first_day) AS first_day, least(a.last_day, b.last_day) AS last_day
    FROM (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM json_bars GROUP BY symbol) AS a
    JOIN (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM csv_bars GROUP BY symbol) AS b
        USING (symbol)
),
compared AS (
    SELECT symbol, trade_date,
           CASE
               WHEN csv_bars.close IS NULL THEN 'only_json'
               WHEN json_bars.close IS NULL THEN 'only_csv'
               WHEN json_bars.close <> csv_bars.close THEN 'close_differs'
               WHEN json_bars.volume <> csv_bars.volume THEN 'volume_differs'
           END AS finding,
           json_bars.close AS json_close, csv_bars.close AS csv_close,
           json_bars.volume AS json_volume, csv_bars.volume AS csv_volume
    FROM json_bars
    FULL JOIN csv_bars USING (symbol, trade_date)
)
SELECT compared.*
FROM compared
JOIN overlap USING (symbol)
WHERE finding IS NOT NULL AND trade_date BETWEEN first_day AND last_day
