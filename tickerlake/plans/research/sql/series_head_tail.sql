-- uses: feature_table
SELECT symbol, 'head' AS side, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INTEGER AS row_position,
       date, close_price, return_pct
FROM feature_table QUALIFY row_position <= 10
UNION ALL
SELECT symbol, 'tail', (row_number() OVER (PARTITION BY symbol ORDER BY date DESC))::INTEGER AS row_position,
       date, close_price, return_pct
FROM feature_table QUALIFY row_position <= 10
