-- uses: feature_table
SELECT *, macd - signal_line AS macd_histogram
FROM (
    SELECT symbol, date, macd,
           list_reduce(list(macd) OVER (PARTITION BY symbol ORDER BY date),
                       lambda e, x: 0.2 * x + 0.8 * e) AS signal_line
    FROM feature_table
)
