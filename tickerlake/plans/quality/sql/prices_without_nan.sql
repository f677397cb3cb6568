-- NaN is found by its text, because DuckDB folds isnan away by Parquet statistics that leave NaN out.
SELECT symbol, date, if(COLUMNS('_price$')::VARCHAR LIKE '%nan', NULL, COLUMNS('_price$')), volume, load_timestamp
FROM raw_prices
