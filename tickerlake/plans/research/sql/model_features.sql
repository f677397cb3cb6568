-- uses: feature_table
SELECT * FROM (
    SELECT symbol, date, close_price, volume::DOUBLE AS volume, macd, rsi, atr, return_pct, volatility_14,
           upper_band - lower_band AS band_width
    FROM feature_table
)
WHERE COLUMNS(*) IS NOT NULL
