-- uses: feature_table
WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT date) FROM feature_table)) AS date
    FROM (SELECT DISTINCT symbol FROM feature_table)
)
SELECT date, symbol,
       coalesce(last_value(f.return_pct IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date),
                last_value(f.return_pct IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date DESC)) AS return_pct,
       f.return_pct IS NULL AS is_filled
FROM grid LEFT JOIN feature_table f USING (symbol, date)
