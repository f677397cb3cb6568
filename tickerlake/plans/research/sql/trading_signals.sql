-- uses: feature_table, macd_signal
WITH flags AS (
    SELECT symbol, date, close_price,
           close_price - f.upper_band >= -1e-9 AS upper_band,
           close_price - f.lower_band <= 1e-9 AS lower_band,
           macd_histogram > 1e-9 AND lag(macd_histogram) OVER w <= 1e-9 AS macd_cross_up,
           macd_histogram < -1e-9 AND lag(macd_histogram) OVER w >= -1e-9 AS macd_cross_down,
           rsi - 70 >= -1e-9 AS overbought,
           rsi - 30 <= 1e-9 AS oversold
    FROM feature_table f JOIN macd_signal USING (symbol, date)
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, signal_name, close_price
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (symbol, date, close_price)) INTO NAME signal_name VALUE holds)
WHERE holds
