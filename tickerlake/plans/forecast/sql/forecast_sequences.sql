-- uses: scaled_features, sample_splits
WITH samples AS (
    SELECT symbol, date, min(date) OVER w AS window_start, split, close_price AS label,
           flatten(list([close_price, volume, macd, rsi, atr, return_pct, volatility_14, band_width]) OVER w) AS v
    FROM scaled_features JOIN sample_splits USING (symbol, date)
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING)
    QUALIFY split <> 'input'
)
SELECT * EXCLUDE (v), list_sum(list_transform(v, lambda x, i: i * x)) AS weighted_sum,
       list_avg(v[1:80]) AS block_1, list_avg(v[81:160]) AS block_2, list_avg(v[161:240]) AS block_3,
       list_avg(v[241:320]) AS block_4, list_avg(v[321:400]) AS block_5
FROM samples
