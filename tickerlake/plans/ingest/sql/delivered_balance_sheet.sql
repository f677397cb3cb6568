-- uses: report_fields
WITH measures AS (
    PIVOT (SELECT * FROM report_fields WHERE endpoint = 'balance_sheet')
    ON column_name IN (
        total_assets, total_current_assets, cash_and_cash_equivalents_at_carrying_value,
        cash_and_short_term_investments, inventory, current_net_receivables, total_non_current_assets,
        property_plant_equipment, accumulated_depreciation_amortization_ppe, intangible_assets,
        intangible_assets_excluding_goodwill, goodwill, investments, long_term_investments, short_term_investments,
        other_current_assets, other_non_current_assets, total_liabilities, total_current_liabilities,
        current_accounts_payable, deferred_revenue, current_debt, short_term_debt, total_non_current_liabilities,
        capital_lease_obligations, long_term_debt, current_long_term_debt, long_term_debt_noncurrent,
        short_long_term_debt_total, other_current_liabilities, other_non_current_liabilities,
        total_shareholder_equity, treasury_stock, retained_earnings, common_stock, common_stock_shares_outstanding
    )
    USING max(whole_number)
    GROUP BY symbol, fiscal_date_ending, report_type, reported_currency, load_timestamp, payload_id
)
SELECT * EXCLUDE (load_timestamp, payload_id), load_timestamp, payload_id FROM measures
