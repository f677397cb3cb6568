-- uses: winning_reports
WITH fields AS (
    SELECT *, record ->> 'reportedDate' AS reported_date, record ->> 'reportTime' AS report_time,
           try_cast(record ->> 'reportedEPS' AS DOUBLE) AS reported_eps,
           try_cast(record ->> 'estimatedEPS' AS DOUBLE) AS estimated_eps,
           try_cast(record ->> 'surprise' AS DOUBLE) AS surprise,
           try_cast(record ->> 'surprisePercentage' AS DOUBLE) AS surprise_percentage
    FROM winning_reports WHERE endpoint = 'earnings'
)
SELECT symbol, fiscal_date_ending, report_type,
       nullif(nullif(COLUMNS(['reported_date', 'report_time']), 'None'), 'nan'),
       if(isfinite(COLUMNS('_eps$|^surprise')), COLUMNS('_eps$|^surprise'), NULL),
       load_timestamp, payload_id
FROM fields
