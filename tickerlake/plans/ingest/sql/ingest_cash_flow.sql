-- uses: delivered_cash_flow
SELECT * EXCLUDE (payload_id) FROM delivered_cash_flow d
WHERE NOT EXISTS (
    SELECT 1 FROM raw_cash_flow r WHERE r.symbol = d.symbol AND r.fiscal_date_ending >= d.fiscal_date_ending
)
UNION ALL
(SELECT DISTINCT ON (symbol, fiscal_date_ending, report_type) * FROM raw_cash_flow ORDER BY load_timestamp DESC)
