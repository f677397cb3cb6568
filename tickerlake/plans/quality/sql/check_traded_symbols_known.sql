SELECT symbol, date, volume, load_timestamp
FROM raw_prices
WHERE volume > 0 AND symbol NOT IN (SELECT symbol FROM raw_company WHERE is_actively_trading)
