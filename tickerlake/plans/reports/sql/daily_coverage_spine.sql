SELECT day::DATE AS date_day, row_number() OVER (ORDER BY day) AS generated_number,
       count(date) AS row_count, count(DISTINCT symbol) AS symbol_count
FROM range(DATE '2015-01-01', DATE '2025-12-20', INTERVAL 1 DAY) days (day)
LEFT JOIN raw_prices ON date::DATE = day::DATE
GROUP BY day
