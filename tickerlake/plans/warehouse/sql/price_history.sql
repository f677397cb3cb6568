-- uses: daily_bars
SELECT * FROM daily_bars
WHERE close_price IS NOT NULL AND symbol IN (SELECT left(trim(symbol, ' '), 50) FROM raw_company)
