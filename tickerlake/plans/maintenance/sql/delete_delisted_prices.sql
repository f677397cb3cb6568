SELECT * FROM raw_prices
WHERE symbol NOT IN (
    SELECT symbol FROM raw_company GROUP BY symbol HAVING NOT arg_max_null(is_actively_trading, load_timestamp)
)
