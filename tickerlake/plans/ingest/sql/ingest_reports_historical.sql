-- uses: delivered_headlines
WITH candidates AS (
    SELECT *, true AS is_new FROM delivered_headlines WHERE fiscal_date_ending >= TIMESTAMP '2015-01-01'
    UNION ALL BY NAME SELECT *, 'earnings' AS dataset, reported_eps AS headline FROM raw_earnings
    UNION ALL BY NAME SELECT *, 'balance_sheet' AS dataset, total_assets AS headline FROM raw_balance_sheet
    UNION ALL BY NAME SELECT *, 'cash_flow' AS dataset, operating_cashflow AS headline FROM raw_cash_flow
    UNION ALL BY NAME SELECT *, 'income_statement' AS dataset, total_revenue AS headline FROM raw_income_statement
)
SELECT dataset, symbol, fiscal_date_ending, report_type,
       CASE WHEN is_new IS NULL THEN 'stored' WHEN count(*) OVER w > 1 THEN 'replaced' ELSE 'inserted' END AS origin,
       headline, load_timestamp
FROM candidates
WINDOW w AS (PARTITION BY dataset, symbol, fiscal_date_ending, report_type)
QUALIFY row_number() OVER (w ORDER BY is_new NULLS LAST, load_timestamp DESC) = 1
