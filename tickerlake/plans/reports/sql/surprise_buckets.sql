-- uses: current_earnings
-- NaN is found by its text, because DuckDB folds isnan away by Parquet statistics that leave NaN out.
SELECT bucket, if(bucket > 0, 5 * bucket - 55, NULL)::DOUBLE AS bucket_low,
       if(bucket < 21, 5 * bucket - 50, NULL)::DOUBLE AS bucket_high, count(*) AS report_count
FROM (
    SELECT len(list_filter(range(-50, 51, 5), lambda edge: edge <= surprise_percentage))::INTEGER AS bucket
    FROM current_earnings WHERE surprise_percentage::VARCHAR NOT LIKE '%nan'
)
GROUP BY bucket
