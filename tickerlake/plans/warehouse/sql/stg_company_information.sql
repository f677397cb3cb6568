WITH filled AS (
    SELECT md5(symbol) AS company_info_id,
           trim(coalesce(COLUMNS(['company_name', 'exchange_full_name', 'exchange_code', 'industry', 'sector',
                                  'ceo', 'country', 'state', 'city']), 'Unknown'), ' '),
           trim(COLUMNS(['symbol', 'cik', 'isin', 'cusip', 'price_range', 'currency', 'website',
                         'description', 'address', 'zip', 'phone']), ' '),
           COLUMNS(['price', 'beta', 'last_dividend', 'change_value', 'change_percentage'])::VARCHAR,
           is_etf, is_actively_trading, is_adr, is_fund, volume, average_volume, image, default_image,
           market_cap, full_time_employees, ipo_date, load_timestamp
    FROM raw_company
)
SELECT company_info_id, symbol[:50] AS symbol, company_name[:255] AS company_name,
       cik[:20] AS cik_code, isin[:20] AS isin_code, cusip[:20] AS cusip_code,
       exchange_full_name[:255] AS exchange_full_name, exchange_code[:50] AS exchange_code,
       industry[:100] AS industry, sector[:100] AS sector,
       try_cast(price AS DECIMAL(18, 4)) AS current_price, market_cap::DECIMAL(24, 2) AS market_cap,
       try_cast(beta AS DECIMAL(10, 4)) AS beta,
       try_cast(COLUMNS(['last_dividend', 'change_value']) AS DECIMAL(18, 4)),
       try_cast(change_percentage AS DECIMAL(10, 4)) AS change_percentage,
       volume, average_volume, price_range[:100] AS price_range, currency[:10] AS currency,
       ceo, website, description, country, state, city, address, zip AS zip_code, phone, full_time_employees,
       is_etf, is_actively_trading, is_adr, is_fund, ipo_date::DATE AS ipo_date, image AS image_url, default_image,
       load_timestamp AS source_load_timestamp, TIMESTAMP '2025-12-20 06:00:00' AS processed_at
FROM filled
