-- uses: close_summary, risk_return, risk_quadrants, performance_tiers, volume_share
SELECT symbol, mean_close, median_close, trading_days, risk_return.avg_return, avg_volatility, total_return,
       std_return, quadrant, performance_rank, tier, volume_pct
FROM close_summary
JOIN risk_return USING (symbol)
JOIN risk_quadrants USING (symbol)
JOIN performance_tiers USING (symbol)
JOIN volume_share USING (symbol)
