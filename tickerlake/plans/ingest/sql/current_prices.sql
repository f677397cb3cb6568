SELECT DISTINCT ON (symbol, date) * FROM raw_prices ORDER BY load_timestamp DESC
