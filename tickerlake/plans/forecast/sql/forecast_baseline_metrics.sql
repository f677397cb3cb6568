-- uses: sample_splits
SELECT symbol, count(*) AS test_count, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
       if(count(DISTINCT actual_close) > 1, 1 - sum(e * e) / regr_sxx(actual_close, actual_close), NULL) AS r2,
       100 * avg(abs(e / actual_close)) FILTER (actual_close <> 0) AS mape,
       CASE WHEN r2 > 0.9 THEN 'high' WHEN r2 > 0.7 THEN 'fair' ELSE 'needs_tuning' END AS grade
FROM (SELECT *, actual_close - previous_close AS e FROM sample_splits WHERE split = 'test')
GROUP BY symbol
