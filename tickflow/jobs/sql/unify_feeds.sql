SELECT * FROM unified_bars
