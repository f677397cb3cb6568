-- uses: triaged_payloads
SELECT payload_id, symbol, endpoint, status, if(status = 'ok', records, 0)::INTEGER AS record_count
FROM triaged_payloads
