-- uses: feature_table
WITH quartiles AS (
    SELECT symbol, quantile_cont(close_price, 0.25) AS q1, quantile_cont(close_price, 0.75) AS q3
    FROM feature_table GROUP BY symbol
),
marked AS (
    SELECT *, close_price BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM feature_table JOIN quartiles USING (symbol)
)
SELECT symbol, count(*) AS row_count, avg(close_price) AS mean_close, stddev_samp(close_price) AS std_close,
       min(close_price) AS min_close, q1, median(close_price) AS median_close, q3, max(close_price) AS max_close,
       least(q1, min(close_price) FILTER (inside)) AS whisker_low,
       greatest(q3, max(close_price) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM marked GROUP BY symbol, q1, q3
