WITH compared AS (
    SELECT symbol, daily_return AS own,
           avg(daily_return) OVER (
               PARTITION BY market_code, trade_date ORDER BY symbol
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
           ) AS others
    FROM stock_returns
    JOIN listings USING (symbol)
    QUALIFY others IS NOT NULL
)
SELECT symbol, market_code, count(own) AS n_days,
       CASE WHEN n_days >= 30 AND min(others) < max(others) THEN regr_slope(own, others) END AS beta,
       CASE WHEN n_days >= 30 AND min(others) < max(others) AND min(own) < max(own) THEN corr(own, others) END AS correlation
FROM listings
LEFT JOIN compared USING (symbol)
WHERE market_code IS NOT NULL
GROUP BY symbol, market_code
