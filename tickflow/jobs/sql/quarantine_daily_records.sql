SELECT feed, source_file, symbol, trade_date, close, volume,
       list_filter([
           CASE WHEN (close > 0) IS NOT TRUE THEN 'price_positive' END,
           CASE WHEN (trade_date IS NOT NULL) IS NOT TRUE THEN 'time_present' END,
           CASE WHEN (volume IS NOT NULL) IS NOT TRUE THEN 'volume_present' END
       ], lambda rule: rule IS NOT NULL) AS failed_rules
FROM (SELECT * FROM json_records UNION ALL BY NAME SELECT * FROM csv_records)
WHERE len(failed_rules) > 0
