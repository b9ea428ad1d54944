SELECT seq, symbol, event_ts, price, n::INT AS n_neighbours, twice_median::DOUBLE / 2 AS neighbour_median,
       price::DOUBLE / neighbour_median - 1 AS deviation
FROM (
    SELECT *, len(around) AS n, around[(n + 1) // 2]::DECIMAL(22, 4) + around[n // 2 + 1] AS twice_median
    FROM (
        SELECT *, list_sort(list(price) OVER (
            PARTITION BY symbol, trade_date ORDER BY event_ts, seq
            ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW
        )) AS around
        FROM trades
    )
)
WHERE n >= 4 AND abs(price::DECIMAL(22, 4) * 2 - twice_median) * 5 > twice_median
