-- uses: price_history
WITH sessions AS (
    SELECT symbol, date, COLUMNS('_price$')::DOUBLE, volume,
           lag(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY date) AS before
    FROM price_history
),
moves AS (
    SELECT *, close_price - before AS change,
           greatest(high_price - low_price, abs(high_price - before), abs(low_price - before)) AS true_range,
           (close_price / nullif(before, 0) - 1) * 100 AS return_pct
    FROM sessions
),
windows AS (
    SELECT *, avg(close_price) OVER w7 AS sma7, avg(close_price) OVER w21 AS sma21,
           stddev_samp(close_price) OVER w21 AS deviation,
           list_reduce(list(close_price) OVER w, lambda e, x: 2 / 27 * x + (1 - 2 / 27) * e) AS ema26,
           list_reduce(list(close_price) OVER w, lambda e, x: 2 / 13 * x + (1 - 2 / 13) * e) AS ema12,
           avg(if(change > 0, change, 0)) OVER w14 AS gain, avg(if(change < 0, -change, 0)) OVER w14 AS loss,
           if(count(true_range) OVER w14 = 14, avg(true_range) OVER w14, NULL) AS atr,
           if(count(return_pct) OVER w14 = 14, stddev_samp(return_pct) OVER w14, NULL) AS volatility_14
    FROM moves
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           w7 AS (w ROWS 6 PRECEDING), w14 AS (w ROWS 13 PRECEDING), w21 AS (w ROWS 20 PRECEDING)
    QUALIFY row_number() OVER w > 20
)
SELECT symbol, date, COLUMNS('_price$'), volume, sma7, sma21, ema26, ema12, ema12 - ema26 AS macd,
       sma21 + 2 * deviation AS upper_band, sma21 - 2 * deviation AS lower_band,
       100 * gain / nullif(gain + loss, 0) AS rsi, atr, return_pct, volatility_14
FROM windows
