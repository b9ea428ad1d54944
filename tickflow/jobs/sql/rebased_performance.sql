WITH based AS (
    SELECT bar.symbol, bar.trade_date, bar.close, earlier.trade_date AS earlier_date, earlier.close AS earlier_close
    FROM bars AS bar
    ASOF LEFT JOIN bars AS earlier
        ON earlier.symbol = bar.symbol AND earlier.trade_date < date_trunc('year', bar.trade_date)::DATE
),
levels AS (
    SELECT symbol, trade_date, coalesce(earlier_date, first(trade_date) OVER by_day) AS base_date,
           100 * close::DOUBLE / coalesce(earlier_close, first(close) OVER by_day) AS rebased
    FROM based
    WINDOW by_day AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT *, count(*) OVER (PARTITION BY trade_date) AS n_symbols,
       (rank() OVER (PARTITION BY trade_date ORDER BY round(rebased, 8)) - 1) / nullif(n_symbols - 1, 0) AS share_beaten
FROM levels
