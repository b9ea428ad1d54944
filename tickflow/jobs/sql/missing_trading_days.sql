WITH calendar AS (
    SELECT symbol, market_code, day, row_number() OVER (PARTITION BY symbol ORDER BY day) AS day_no
    FROM (
        SELECT symbol, market_code, holidays, first_day + unnest(range(last_day - first_day + 1))::INT AS day
        FROM (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM bars GROUP BY symbol)
        JOIN listings USING (symbol)
        JOIN markets USING (market_code)
    )
    WHERE isodow(day) <= 5 AND NOT coalesce(list_contains(holidays, day), false)
),
missing AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run
    FROM calendar
    WHERE NOT EXISTS (SELECT 1 FROM bars WHERE bars.symbol = calendar.symbol AND bars.trade_date = calendar.day)
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS n_days, market_code
FROM missing
GROUP BY symbol, market_code, run
