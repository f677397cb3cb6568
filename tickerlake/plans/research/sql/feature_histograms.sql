-- uses: feature_values
WITH ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM feature_values GROUP BY feature
),
counts AS (
    SELECT feature, least(floor(30 * (x - lo) / (hi - lo) + 1e-9) + 1, 30)::INTEGER AS bin, count(*) AS n
    FROM feature_values JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low, lo + bin * (hi - lo) / 30 AS bin_high,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(1, 31))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
