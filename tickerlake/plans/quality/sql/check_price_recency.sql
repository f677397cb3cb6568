SELECT symbol, max(date)::DATE AS most_recent, DATE '2025-12-10' AS threshold
FROM raw_prices GROUP BY symbol HAVING most_recent < threshold
