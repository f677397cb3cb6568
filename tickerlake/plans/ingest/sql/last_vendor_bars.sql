-- NaN is found by its text, because DuckDB folds isnan away by Parquet statistics that leave NaN out.
SELECT DISTINCT ON (symbol, date)
       symbol, date,
       if(COLUMNS('^(open|high|low|close)$')::VARCHAR LIKE '%nan', NULL,
          COLUMNS('^(open|high|low|close)$')) AS '\1_price',
       volume, TIMESTAMP '2025-12-20 06:00:00' AS load_timestamp
FROM vendor_bars ORDER BY bar_id DESC
