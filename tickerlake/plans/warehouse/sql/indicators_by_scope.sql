-- uses: daily_bars, company_ranges
-- DuckDB divides decimals as doubles, so each quotient is kept as [numerator, denominator] in whole
-- hundredths and rounded in integers.
WITH scoped AS (
    SELECT full_history, company_key, company_name, industry, b.*,
           (b.close_price::DECIMAL(30, 4) * 10000)::HUGEINT AS c,
           (b.high_price::DECIMAL(30, 4) * 10000)::HUGEINT AS h,
           (b.low_price::DECIMAL(30, 4) * 10000)::HUGEINT AS l
    FROM (SELECT *, unnest([true, false]) AS full_history FROM company_ranges WHERE is_current) v
    JOIN daily_bars b ON b.symbol = v.symbol AND (full_history OR date >= valid_from::DATE)
),
fractions AS (
    SELECT *,
           [(c - lag(c) OVER w) * 10000, lag(c) OVER w] AS q_return,
           [(h - l) * 10000, l] AS q_spread,
           [sum(c) OVER w7, 100 * count(c) OVER w7] AS q_ma7,
           [sum(c) OVER w30, 100 * count(c) OVER w30] AS q_ma30,
           [sum(volume) OVER w20, count(volume) OVER w20] AS q_volume,
           max(high_price) OVER w20 AS high_20_days,
           min(low_price) OVER w20 AS low_20_days,
           stddev_samp(c) OVER w30 / 10000 AS volatility
    FROM scoped
    WINDOW w AS (PARTITION BY full_history, symbol ORDER BY date),
           w7 AS (w ROWS 6 PRECEDING), w20 AS (w ROWS 19 PRECEDING), w30 AS (w ROWS 29 PRECEDING)
),
rounded AS (
    SELECT *, list_transform(
        [q_return, q_spread, q_ma7, q_ma30, q_volume],
        lambda q: (sign(q[1]) * sign(q[2]) * ((2 * abs(q[1]) + abs(q[2])) // nullif(2 * abs(q[2]), 0)))::DECIMAL(26, 0)
    ) AS r
    FROM fractions
)
SELECT full_history, company_key, symbol, company_name, industry,
       strftime(date, '%Y%m%d')::INTEGER AS trading_date, close_price, volume,
       (r[1] * 0.01)::DECIMAL(24, 2) AS daily_return_pct, (r[2] * 0.01)::DECIMAL(24, 2) AS daily_spread_pct,
       (r[3] * 0.01)::DECIMAL(24, 2) AS ma_7_days, (r[4] * 0.01)::DECIMAL(24, 2) AS ma_30_days,
       r[5]::DECIMAL(20, 0) AS avg_volume_20_days, high_20_days, low_20_days,
       (volatility + 1e-11)::DECIMAL(24, 2) AS volatility_30_days
FROM rounded
