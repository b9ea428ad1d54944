WITH falls AS (
    SELECT symbol, trade_date, close, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak,
           1 - close::DOUBLE / peak AS drawdown
    FROM bars
),
troughs AS (
    SELECT symbol, trade_date AS trough_date, peak AS trough_peak
    FROM falls
    WHERE close < peak
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(drawdown, 10) DESC, trade_date) = 1
)
SELECT symbol, max(drawdown) AS max_drawdown, arg_max(drawdown, trade_date) AS current_drawdown,
       max(trade_date) FILTER (trade_date < trough_date AND close = trough_peak) AS peak_date, trough_date,
       min(trade_date) FILTER (trade_date > trough_date AND close >= trough_peak) AS recovery_date
FROM falls
LEFT JOIN troughs USING (symbol)
GROUP BY symbol, trough_date
