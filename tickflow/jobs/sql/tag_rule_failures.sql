SELECT bar_id, symbol, trade_date,
       list_filter([
           CASE WHEN (close > 0) IS NOT TRUE THEN 'price_positive' END,
           CASE WHEN (low <= open AND open <= high AND low <= close AND close <= high) IS NOT TRUE THEN 'range_ordered' END,
           CASE WHEN (symbol IS NOT NULL) IS NOT TRUE THEN 'symbol_present' END,
           CASE WHEN (volume >= 0) IS NOT TRUE THEN 'volume_not_negative' END,
           CASE WHEN (volume IS NOT NULL) IS NOT TRUE THEN 'volume_present' END,
           CASE WHEN (isodow(trade_date) <= 5) IS NOT TRUE THEN 'weekday' END
       ], lambda rule: rule IS NOT NULL) AS failed_rules,
       len(failed_rules) = 0 AS clean
FROM daily_bars
