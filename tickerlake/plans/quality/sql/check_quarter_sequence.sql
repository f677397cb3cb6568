-- uses: all_reports
SELECT *, lag(fiscal_month) OVER (PARTITION BY table_name, symbol ORDER BY fiscal_month) AS previous_month,
       date_diff('month', previous_month, fiscal_month)::INTEGER AS months_apart
FROM (
    SELECT DISTINCT table_name, symbol, date_trunc('month', fiscal_date_ending)::DATE AS fiscal_month
    FROM all_reports WHERE report_type = 'quarterly'
)
QUALIFY months_apart <> 3
