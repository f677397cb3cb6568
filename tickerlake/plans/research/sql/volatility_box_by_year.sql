-- uses: feature_table
WITH known AS (SELECT symbol, year(date)::INTEGER AS year, volatility_14 AS v FROM feature_table WHERE v IS NOT NULL),
quartiles AS (SELECT symbol, year, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM known GROUP BY ALL),
marked AS (
    SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM known JOIN quartiles USING (symbol, year)
)
SELECT symbol, year, count(*) AS value_count, least(q1, min(v) FILTER (inside)) AS whisker_low,
       q1, median(v) AS median, q3, greatest(q3, max(v) FILTER (inside)) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM marked GROUP BY symbol, year, q1, q3
