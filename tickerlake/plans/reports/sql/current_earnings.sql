SELECT DISTINCT ON (symbol, fiscal_date_ending, report_type) * FROM raw_earnings ORDER BY load_timestamp DESC
