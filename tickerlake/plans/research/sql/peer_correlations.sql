-- uses: return_correlation
SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS peer, correlation
FROM return_correlation
WHERE symbol_a <> symbol_b AND correlation IS NOT NULL
