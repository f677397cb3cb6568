-- uses: earnings_reactions
-- NaN is found by its text, because DuckDB folds isnan away by Parquet statistics that leave NaN out.
SELECT sector,
       CASE WHEN surprise_percentage IS NULL OR surprise_percentage::VARCHAR LIKE '%nan' THEN 'unknown'
            WHEN surprise_percentage > 0 THEN 'beat' WHEN surprise_percentage < 0 THEN 'miss' ELSE 'met' END AS outcome,
       count(*) AS report_count, count(DISTINCT symbol) AS symbol_count,
       avg((price_day_3::DOUBLE - price_day_0) / price_day_0 * 100) AS avg_impact_pct,
       count(*) FILTER ((price_day_3::DOUBLE - price_day_0) / price_day_0 > 0) AS rising_count
FROM earnings_reactions
WHERE price_day_0 <> 0
GROUP BY ALL
