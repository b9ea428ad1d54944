WITH moves AS (
    SELECT *,
           (lag(close) OVER by_day * 10000)::DOUBLE / (close * 10000)::DOUBLE AS step,
           (lag(close, 2) OVER by_day * 10000)::DOUBLE / (lead(close) OVER by_day * 10000)::DOUBLE AS wider_step
    FROM (SELECT symbol, trade_date, close::DECIMAL(38, 4) AS close, volume FROM bars)
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
),
marked AS (
    SELECT *, list_filter(
        [2, 1 / 2, 3, 1 / 3, 4, 1 / 4, 5, 1 / 5, 10, 1 / 10],
        lambda ratio: abs(step / ratio - 1) <= 0.1 AND abs(wider_step / ratio - 1) <= 0.2
    )[1] AS split_ratio
    FROM moves
)
SELECT symbol, trade_date, close::DECIMAL(18, 4) AS close, split_ratio,
       close / coalesce(product(split_ratio) OVER later, 1) AS adjusted_close,
       volume * coalesce(product(split_ratio) OVER later, 1) AS adjusted_volume
FROM marked
WINDOW later AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
