-- uses: delivered_earnings
SELECT * EXCLUDE (payload_id) FROM delivered_earnings d
WHERE NOT EXISTS (
    SELECT 1 FROM raw_earnings r WHERE r.symbol = d.symbol AND r.fiscal_date_ending >= d.fiscal_date_ending
)
UNION ALL
(SELECT DISTINCT ON (symbol, fiscal_date_ending, report_type) * FROM raw_earnings ORDER BY load_timestamp DESC)
