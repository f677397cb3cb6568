-- uses: company_snapshot_scd2
SELECT * FROM company_snapshot_scd2
