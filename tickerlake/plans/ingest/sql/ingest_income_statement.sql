-- uses: delivered_income_statement
SELECT * EXCLUDE (payload_id) FROM delivered_income_statement d
WHERE NOT EXISTS (
    SELECT 1 FROM raw_income_statement r WHERE r.symbol = d.symbol AND r.fiscal_date_ending >= d.fiscal_date_ending
)
UNION ALL
(SELECT DISTINCT ON (symbol, fiscal_date_ending, report_type) * FROM raw_income_statement ORDER BY load_timestamp DESC)
