SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY market_code ORDER BY trade_date) AS index_level
FROM (
    SELECT coalesce(listings.market_code, 'unknown') AS market_code, trade_date,
           count(*) FILTER (daily_return > 0) AS n_up, count(*) FILTER (daily_return < 0) AS n_down,
           count(*) FILTER (daily_return = 0) AS n_flat,
           avg(daily_return) AS mean_return, median(daily_return) AS median_return
    FROM stock_returns
    LEFT JOIN listings USING (symbol)
    GROUP BY ALL
)
