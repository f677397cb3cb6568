-- uses: feature_values, sample_splits
WITH bounded AS (
    SELECT symbol, date, split <> 'test' AS in_training, feature, x,
           min(x) FILTER (split <> 'test') OVER w AS lo, max(x) FILTER (split <> 'test') OVER w AS hi
    FROM feature_values JOIN sample_splits USING (symbol, date)
    WINDOW w AS (PARTITION BY symbol, feature)
)
PIVOT bounded
ON feature IN ('close_price', 'volume', 'macd', 'rsi', 'atr', 'return_pct', 'volatility_14', 'band_width')
USING max((x - lo) / if(hi - lo < 1e-9, 1, hi - lo))
GROUP BY symbol, date, in_training
