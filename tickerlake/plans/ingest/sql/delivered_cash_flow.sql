-- uses: report_fields
WITH measures AS (
    PIVOT (SELECT * FROM report_fields WHERE endpoint = 'cash_flow')
    ON column_name IN (
        operating_cashflow, payments_for_operating_activities, proceeds_from_operating_activities,
        change_in_operating_liabilities, change_in_operating_assets, depreciation_depletion_and_amortization,
        change_in_receivables, change_in_inventory, capital_expenditures, cashflow_from_investment,
        cashflow_from_financing, proceeds_from_repayments_of_short_term_debt, payments_for_repurchase_of_common_stock,
        payments_for_repurchase_of_equity, payments_for_repurchase_of_preferred_stock, dividend_payout,
        dividend_payout_common_stock, dividend_payout_preferred_stock, proceeds_from_issuance_of_common_stock,
        proceeds_from_issuance_of_long_term, proceeds_from_issuance_of_preferred_stock,
        proceeds_from_repurchase_of_equity, proceeds_from_sale_of_treasury_stock, change_in_cash_and_cash_equivalents,
        change_in_exchange_rate, net_income
    )
    USING max(whole_number)
    GROUP BY symbol, fiscal_date_ending, report_type, reported_currency, load_timestamp, payload_id
)
SELECT * EXCLUDE (load_timestamp, payload_id), load_timestamp, payload_id FROM measures
