SELECT * FROM daily_bars
WHERE close > 0 AND symbol IS NOT NULL AND trade_date IS NOT NULL AND volume IS NOT NULL
