SELECT md5(concat_ws('-', symbol, fiscal_date_ending, report_type)) AS balance_sheet_id,
       left(trim(COLUMNS(['symbol', 'report_type']), ' '), 50),
       fiscal_date_ending::DATE AS fiscal_date_ending,
       left(trim(reported_currency, ' '), 10) AS reported_currency,
       * EXCLUDE (symbol, fiscal_date_ending, report_type, reported_currency, load_timestamp),
       load_timestamp AS source_load_timestamp,
       TIMESTAMP '2025-12-20 06:00:00' AS processed_at
FROM raw_balance_sheet
