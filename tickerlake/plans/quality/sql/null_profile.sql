WITH counts AS (
    SELECT 'raw_prices' AS table_name, count(*) AS row_count,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
    FROM raw_prices
    UNION ALL BY NAME
    SELECT 'raw_company' AS table_name, count(*) AS row_count,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
    FROM raw_company
    UNION ALL BY NAME
    SELECT 'raw_earnings' AS table_name, count(*) AS row_count,
           count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', NULL, COLUMNS(*)))
    FROM raw_earnings
    UNION ALL BY NAME
    SELECT 'raw_balance_sheet' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_balance_sheet
    UNION ALL BY NAME
    SELECT 'raw_cash_flow' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_cash_flow
    UNION ALL BY NAME
    SELECT 'raw_income_statement' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM raw_income_statement
)
SELECT table_name, column_name, row_count, row_count - present AS missing_count
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
