SELECT 'raw_earnings' AS table_name, * FROM raw_earnings
UNION ALL BY NAME SELECT 'raw_balance_sheet' AS table_name, * FROM raw_balance_sheet
UNION ALL BY NAME SELECT 'raw_cash_flow' AS table_name, * FROM raw_cash_flow
UNION ALL BY NAME SELECT 'raw_income_statement' AS table_name, * FROM raw_income_statement
