-- uses: all_reports
WITH latest AS (
    SELECT DISTINCT ON (table_name, symbol, fiscal_date_ending, report_type) *
    FROM all_reports WHERE table_name <> 'raw_earnings' ORDER BY load_timestamp DESC
)
SELECT symbol, fiscal_date_ending, report_type,
       coalesce(sum(list_sum([short_term_debt, long_term_debt, capital_lease_obligations])), 0)::DECIMAL(21, 0)
           AS total_debt,
       (coalesce(sum(operating_cashflow), 0) - coalesce(sum(capital_expenditures), 0))::DECIMAL(21, 0)
           AS free_cash_flow,
       max(net_income) FILTER (table_name = 'raw_income_statement') / nullif(max(total_revenue), 0) AS net_margin,
       max(total_current_assets) / nullif(max(total_current_liabilities), 0) AS current_ratio,
       total_debt::DOUBLE / nullif(max(total_shareholder_equity), 0) AS debt_to_equity
FROM latest GROUP BY symbol, fiscal_date_ending, report_type
