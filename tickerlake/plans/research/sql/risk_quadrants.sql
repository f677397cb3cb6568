-- uses: feature_table
SELECT *, avg_return / nullif(std_return, 0) AS sharpe_ratio,
       ['safe', 'ideal', 'dangerous', 'speculative'][
           1 + (avg_return > avg(avg_return) OVER ())::INTEGER + 2 * (std_return > avg(std_return) OVER ())::INTEGER
       ] AS quadrant
FROM (SELECT symbol, avg(return_pct) AS avg_return, stddev_samp(return_pct) AS std_return FROM feature_table GROUP BY 1)
