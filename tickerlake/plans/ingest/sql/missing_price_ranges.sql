SELECT symbol, fetch_mode, latest_date,
       if(fetch_mode = 'daily' AND latest_date IS NOT NULL, latest_date + INTERVAL 1 DAY, '2015-01-01') AS start_date,
       TIMESTAMP '2025-12-20 06:00:00' AS end_date
FROM (SELECT DISTINCT symbol, unnest(['daily', 'historical']) AS fetch_mode FROM tickers WHERE symbol IS NOT NULL)
LEFT JOIN (SELECT symbol, max(date) AS latest_date FROM raw_prices GROUP BY symbol) USING (symbol)
WHERE start_date < end_date
