-- uses: triaged_payloads
WITH sections AS (SELECT *, unnest(['annual', 'quarterly']) AS report_type FROM triaged_payloads WHERE status = 'ok'),
arrays AS (SELECT *, json_extract(json_extract(doc, '$.' || report_type || suffix), '$[*]') AS items FROM sections),
records AS (
    SELECT endpoint, symbol, report_type, payload_id, load_timestamp,
           unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM arrays
)
SELECT DISTINCT ON (endpoint, symbol, fiscal_date_ending, report_type) *,
       try_cast(regexp_extract(record ->> 'fiscalDateEnding', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS fiscal_date_ending
FROM records
WHERE fiscal_date_ending >= TIMESTAMP '0001-01-01'
ORDER BY load_timestamp DESC, payload_id DESC, position
