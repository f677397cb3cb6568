SELECT symbol, date, count(*) AS n_records, count(DISTINCT load_timestamp) AS load_count
FROM raw_prices GROUP BY ALL HAVING n_records > 1
