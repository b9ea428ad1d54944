SELECT DISTINCT least(symbol_a, symbol_b) AS symbol_a, greatest(symbol_a, symbol_b) AS symbol_b
FROM symbol_pairs
WHERE symbol_a <> symbol_b
