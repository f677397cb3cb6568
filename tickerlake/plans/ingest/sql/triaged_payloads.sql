WITH parsed AS (
    SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON AS doc,
           if(endpoint = 'earnings', 'Earnings', 'Reports') AS suffix
    FROM vendor_payloads
),
counted AS (
    SELECT *, json_keys(doc) AS members,
           if(endpoint = 'profile', json_array_length(doc),
              coalesce(json_array_length(doc, '$.annual' || suffix), 0)
              + coalesce(json_array_length(doc, '$.quarterly' || suffix), 0)) AS records
    FROM parsed
)
SELECT *, CASE WHEN doc IS NULL THEN 'invalid_json'
               WHEN 'Note' IN members AND endpoint <> 'profile' THEN 'note'
               WHEN 'Error Message' IN members THEN 'error_message'
               WHEN 'Information' IN members THEN 'information'
               WHEN records > 0 THEN 'ok' ELSE 'empty' END AS status
FROM counted
