-- uses: feature_table
SELECT *, row_number() OVER (ORDER BY round(final_value, 6) DESC, symbol) AS performance_rank,
       CASE WHEN 3 * performance_rank <= count(*) OVER () THEN 'top'
            WHEN 3 * performance_rank <= 2 * count(*) OVER () THEN 'mid' ELSE 'low' END AS tier
FROM (SELECT symbol, 100 * coalesce(product(1 + return_pct / 100), 1) AS final_value FROM feature_table GROUP BY symbol)
