WITH a AS (SELECT symbol, fiscal_date_ending, report_type, net_income FROM raw_income_statement),
b AS (SELECT symbol, fiscal_date_ending, report_type, net_income FROM raw_cash_flow)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
