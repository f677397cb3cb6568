-- uses: accepted_bars, current_prices
SELECT DISTINCT ON (symbol, date) * EXCLUDE (fetch_mode)
FROM (SELECT * FROM accepted_bars WHERE fetch_mode = 'daily' UNION ALL BY NAME SELECT * FROM current_prices)
ORDER BY fetch_mode NULLS LAST
