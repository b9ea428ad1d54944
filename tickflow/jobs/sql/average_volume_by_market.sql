WITH stocks AS (
    SELECT coalesce(market_code, 'unknown') AS market, period, period_start, symbol,
           count(*) AS n, sum(volume) AS total, total * 1000000000 // n AS exact_mean
    FROM bar_periods
    LEFT JOIN listings USING (symbol)
    GROUP BY market, period, period_start, symbol
)
SELECT market AS market_code, period, period_start, count(*) AS n_symbols, sum(n)::BIGINT AS n_bars,
       sum(total)::BIGINT AS total_volume, sum(total) / sum(n) AS avg_volume,
       first(symbol ORDER BY exact_mean DESC, symbol) AS top_symbol, max(total / n) AS top_avg_volume
FROM stocks
GROUP BY ALL
