-- uses: report_fields
WITH measures AS (
    PIVOT (SELECT * FROM report_fields WHERE endpoint = 'income_statement')
    ON column_name IN (
        total_revenue, gross_profit, cost_of_revenue, cost_of_goods_and_services_sold, operating_income,
        selling_general_and_administrative, research_and_development, operating_expenses, investment_income_net,
        net_interest_income, interest_income, interest_expense, non_interest_income, other_non_operating_income,
        depreciation, depreciation_and_amortization, income_before_tax, income_tax_expense, interest_and_debt_expense,
        net_income_from_continuing_operations, comprehensive_income_net_of_tax, ebit, ebitda, net_income
    )
    USING max(whole_number)
    GROUP BY symbol, fiscal_date_ending, report_type, reported_currency, load_timestamp, payload_id
)
SELECT * EXCLUDE (load_timestamp, payload_id), load_timestamp, payload_id FROM measures
