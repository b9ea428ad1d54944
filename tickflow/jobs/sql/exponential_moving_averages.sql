WITH RECURSIVE steps AS MATERIALIZED (
    SELECT symbol, trade_date, bar_no, close::DOUBLE AS close, daily_return * daily_return AS square FROM bar_returns
),
smoothed AS (
    SELECT symbol, trade_date, bar_no, close AS ema_7d, close AS ema_30d, NULL::DOUBLE AS variance
    FROM steps
    WHERE bar_no = 1
    UNION ALL
    SELECT steps.symbol, steps.trade_date, steps.bar_no,
           2 / 8 * close + 6 / 8 * ema_7d, 2 / 31 * close + 29 / 31 * ema_30d,
           coalesce(0.94 * variance + 0.06 * square, square)
    FROM smoothed
    JOIN steps ON steps.symbol = smoothed.symbol AND steps.bar_no = smoothed.bar_no + 1
)
SELECT symbol, trade_date, ema_7d, ema_30d, sqrt(variance) AS ewma_volatility FROM smoothed
