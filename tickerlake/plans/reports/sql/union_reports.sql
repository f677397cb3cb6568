-- uses: all_reports
SELECT table_name AS source_relation, symbol, fiscal_date_ending::DATE AS fiscal_date_ending, report_type,
       reported_currency, reported_eps, total_assets, operating_cashflow, total_revenue, net_income, load_timestamp
FROM all_reports
