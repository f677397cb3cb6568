SELECT symbol, fiscal_date_ending, report_type, load_timestamp, field_name, figure::VARCHAR AS value
FROM raw_balance_sheet UNPIVOT INCLUDE NULLS (
    figure FOR field_name
    IN (COLUMNS(* EXCLUDE (symbol, fiscal_date_ending, report_type, reported_currency, load_timestamp)))
)
