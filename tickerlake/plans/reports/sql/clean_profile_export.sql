SELECT *
FROM (
    SELECT if(COLUMNS(*)::VARCHAR = '', NULL, COLUMNS(*))
    FROM (SELECT DISTINCT ON (symbol) * EXCLUDE (description, phone, image, default_image)
          FROM raw_company ORDER BY load_timestamp DESC)
)
WHERE COLUMNS(['symbol', 'company_name', 'sector', 'industry', 'market_cap']) IS NOT NULL
