-- uses: company_ranges
SELECT DISTINCT ON (company_key, date)
       company_key, strftime(date, '%Y%m%d')::INTEGER AS date_key, c.symbol,
       m.market_cap::DECIMAL(30, 4) AS market_cap
FROM raw_market_cap m
JOIN company_ranges c
  ON c.symbol = left(trim(m.symbol, ' '), 50) AND valid_from::DATE <= date AND date < valid_to::DATE
WHERE year(date) BETWEEN 2010 AND 2035
ORDER BY cap_id DESC
