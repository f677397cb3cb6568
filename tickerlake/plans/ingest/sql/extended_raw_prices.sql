-- uses: ingest_prices_daily
SELECT * FROM raw_prices
UNION ALL
SELECT * FROM ingest_prices_daily WHERE load_timestamp > ALL (SELECT load_timestamp FROM raw_prices)
