SELECT day::DATE AS day, strftime(day, '%Y%m%d')::INTEGER AS date_key
FROM range(DATE '2000-01-01', DATE '2031-01-01', INTERVAL 1 DAY) days (day)
