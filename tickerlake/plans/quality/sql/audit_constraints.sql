-- uses: prices_without_nan, all_reports
WITH keyed AS (
    SELECT table_name, symbol, fiscal_date_ending AS date, report_type FROM all_reports
    UNION ALL BY NAME SELECT 'raw_prices' AS table_name, * FROM prices_without_nan
    UNION ALL BY NAME SELECT 'raw_company' AS table_name, symbol FROM raw_company
    UNION ALL BY NAME SELECT 'raw_market_cap' AS table_name, symbol, date, cap_id FROM raw_market_cap
),
audited (t) AS (
    SELECT 'raw_' || unnest(['prices', 'company', 'earnings', 'balance_sheet', 'cash_flow',
                             'income_statement', 'market_cap'])
),
counted AS (
    SELECT t AS table_name, count(symbol) AS row_count,
           row_count - count(DISTINCT (symbol, date, report_type)) FILTER (symbol IS NOT NULL) AS "unique",
           if(t = 'raw_prices', row_count - count(COLUMNS('^(open_price|close_price|volume)$')), NULL) AS 'not_null_\1',
           if(t = 'raw_market_cap', row_count - count(DISTINCT cap_id), NULL) AS primary_key,
           if(t IN ('raw_prices', 'raw_company', 'raw_market_cap'), NULL,
              count(*) FILTER (report_type NOT IN ('annual', 'quarterly'))) AS report_type_enum,
           if(t = 'raw_company', NULL,
              count(symbol) FILTER (symbol NOT IN (SELECT symbol FROM raw_company))) AS company_fk,
           if(t = 'raw_company', NULL, count(*) FILTER (year(date) NOT BETWEEN 2010 AND 2035)) AS calendar_fk
    FROM audited LEFT JOIN keyed ON keyed.table_name = t
    GROUP BY t
)
SELECT table_name, constraint_name, row_count, violations, violations = 0 AS passed
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME constraint_name VALUE violations)
