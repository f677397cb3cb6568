-- uses: sample_splits
SELECT symbol, date, (row_number() OVER (PARTITION BY symbol ORDER BY date))::INTEGER AS day_number,
       actual_close, previous_close AS predicted_close, abs(actual_close - previous_close) AS abs_error,
       avg(abs_error) OVER (PARTITION BY symbol) AS recent_mae
FROM sample_splits
WHERE split = 'test' AND sample_number > n - 10
