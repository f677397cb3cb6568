-- uses: feature_table
SELECT *, 100 * (total_volume / nullif(sum(total_volume) OVER (), 0)) AS volume_pct,
       total_volume / nullif(max(total_volume) OVER (), 0) AS ratio_to_largest
FROM (SELECT symbol, coalesce(sum(volume), 0)::BIGINT AS total_volume FROM feature_table GROUP BY symbol)
