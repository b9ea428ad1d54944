SELECT symbol, trade_date, opening AS open, coalesce(high, greatest(opening, close)) AS high,
       coalesce(low, least(opening, close)) AS low, close, volume, n_filled
FROM (
    SELECT *, coalesce(open, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), close) AS opening,
           (open IS NULL)::INT + (high IS NULL)::INT + (low IS NULL)::INT AS n_filled
    FROM bars
)
