SELECT symbol, gap_start, gap_end, ((pause + 150000000) // 300000000 - 1)::INT AS n_missed
FROM (
    SELECT symbol, lag(event_ts) OVER (PARTITION BY symbol ORDER BY event_ts) AS gap_start, event_ts AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS pause
    FROM clean_quotes
)
WHERE pause > 450000000 AND pause <= 14400000000
