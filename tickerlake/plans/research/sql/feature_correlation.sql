-- uses: feature_values
WITH names (feature) AS (
    SELECT unnest(['close_price', 'volume', 'macd', 'rsi', 'atr', 'return_pct', 'volatility_14', 'band_width'])
),
cells AS (SELECT feature AS feature_a, unnest((SELECT list(feature) FROM names)) AS feature_b FROM names),
measured AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
           if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM feature_values a JOIN feature_values b USING (symbol, date)
    GROUP BY ALL
)
SELECT feature_a, feature_b, correlation, coalesce(n, 0) AS row_count
FROM cells LEFT JOIN measured USING (feature_a, feature_b)
