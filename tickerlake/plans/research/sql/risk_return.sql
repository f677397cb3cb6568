-- uses: feature_table
SELECT symbol, avg(return_pct) AS avg_return, avg(volatility_14) AS avg_volatility,
       if(avg_volatility > 0, avg_return / avg_volatility, 0) AS sharpe_ratio,
       (coalesce(product(1 + return_pct / 100), 1) - 1) * 100 AS total_return, count(*) AS trading_days
FROM feature_table GROUP BY symbol
