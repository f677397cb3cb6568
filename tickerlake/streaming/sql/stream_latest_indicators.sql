-- uses: current_prices
SELECT symbol, len(closes) AS bar_count, last_date, closes[-1] AS last_close,
       if(bar_count >= 7, list_avg(closes[-7:]), NULL) AS sma7,
       if(bar_count >= 21, list_avg(closes[-21:]), NULL) AS sma21,
       list_reduce(closes, lambda e, x: 2 / 13 * x + (1 - 2 / 13) * e) AS ema12,
       list_reduce(closes, lambda e, x: 2 / 27 * x + (1 - 2 / 27) * e) AS ema26,
       ema12 - ema26 AS macd
FROM (
    SELECT symbol, max(date) AS last_date, list(close_price ORDER BY date) AS closes
    FROM current_prices WHERE isfinite(close_price) GROUP BY symbol
)
