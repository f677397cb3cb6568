-- uses: stg_earnings, company_ranges, daily_bars
SELECT c.company_name, c.sector, c.is_current, e.*, d0.close_price AS price_day_0, d3.close_price AS price_day_3
FROM (SELECT DISTINCT ON (earnings_id) * FROM stg_earnings ORDER BY source_load_timestamp DESC) e
JOIN company_ranges c ON c.symbol = e.symbol AND valid_from <= reported_date AND reported_date < valid_to
JOIN daily_bars d0 ON d0.symbol = e.symbol AND d0.date = reported_date AND d0.close_price IS NOT NULL
JOIN daily_bars d3 ON d3.symbol = e.symbol AND d3.date = reported_date + 3 AND d3.close_price IS NOT NULL
