SELECT left(trim(p.symbol, ' '), 50) AS symbol, p.date::DATE AS date,
       try_cast(COLUMNS('_price$')::VARCHAR AS DECIMAL(18, 4)), volume
FROM raw_prices p
WHERE year(p.date) BETWEEN 2000 AND 2030
QUALIFY row_number() OVER (PARTITION BY left(trim(p.symbol, ' '), 50), p.date::DATE
                           ORDER BY load_timestamp DESC, p.date DESC, p.symbol DESC) = 1
