-- uses: delivered_balance_sheet
SELECT * EXCLUDE (payload_id) FROM delivered_balance_sheet d
WHERE NOT EXISTS (
    SELECT 1 FROM raw_balance_sheet r WHERE r.symbol = d.symbol AND r.fiscal_date_ending >= d.fiscal_date_ending
)
UNION ALL
(SELECT DISTINCT ON (symbol, fiscal_date_ending, report_type) * FROM raw_balance_sheet ORDER BY load_timestamp DESC)
