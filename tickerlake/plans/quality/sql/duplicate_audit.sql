SELECT *, count(*) AS copies, count(*) - 1 AS surplus FROM raw_prices GROUP BY ALL HAVING copies > 1
