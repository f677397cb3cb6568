-- uses: ingest_company_profiles
SELECT * FROM raw_company
UNION ALL
SELECT * FROM ingest_company_profiles WHERE load_timestamp > ALL (SELECT load_timestamp FROM raw_company)
