-- uses: feature_table
SELECT symbol, date, return_pct,
       if(return_pct IS NULL, NULL, 100 * product(1 + return_pct / 100) OVER (PARTITION BY symbol ORDER BY date))
           AS cumulative_return
FROM feature_table
