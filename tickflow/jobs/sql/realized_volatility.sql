WITH slots AS (
    SELECT symbol, trade_date, epoch_us(event_ts) // 300000000 AS slot, last(price ORDER BY event_ts, seq)::DOUBLE AS price
    FROM trades
    GROUP BY ALL
),
changes AS (
    SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol, trade_date ORDER BY slot)) AS change FROM slots
)
SELECT symbol, trade_date, count(change) AS n_returns, sqrt(sum(change * change)) AS realized_volatility,
       max(abs(change)) AS max_abs_return
FROM changes
GROUP BY ALL
