SELECT *, lead(lower_bound) OVER (PARTITION BY symbol
                                  ORDER BY lower_bound, upper_bound, load_timestamp) AS next_lower_bound
FROM (
    SELECT symbol, load_timestamp, min(date)::DATE AS lower_bound, max(date)::DATE + 1 AS upper_bound
    FROM raw_prices GROUP BY ALL
)
QUALIFY upper_bound > next_lower_bound
