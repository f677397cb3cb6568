-- uses: delivered_earnings, delivered_balance_sheet, delivered_cash_flow, delivered_income_statement
SELECT dataset, symbol, fiscal_date_ending, report_type, headline, payload_id, load_timestamp
FROM (
    SELECT *, 'earnings' AS dataset, reported_eps AS headline FROM delivered_earnings
    UNION ALL BY NAME SELECT *, 'balance_sheet' AS dataset, total_assets AS headline FROM delivered_balance_sheet
    UNION ALL BY NAME SELECT *, 'cash_flow' AS dataset, operating_cashflow AS headline FROM delivered_cash_flow
    UNION ALL BY NAME SELECT *, 'income_statement' AS dataset, total_revenue AS headline FROM delivered_income_statement
)
