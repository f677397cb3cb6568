-- uses: all_reports
SELECT table_name AS source_relation, load_timestamp, count(*) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM (
    SELECT table_name, symbol, load_timestamp FROM all_reports
    UNION ALL SELECT 'raw_prices', symbol, load_timestamp FROM raw_prices
    UNION ALL SELECT 'raw_company', symbol, load_timestamp FROM raw_company
)
GROUP BY ALL
