-- uses: company_versions
SELECT scd_id AS company_key, company_info_id AS company_id,
       * EXCLUDE (scd_id, company_info_id, is_first_version) REPLACE (
           if(is_first_version, '1900-01-01', valid_from) AS valid_from,
           coalesce(valid_to, '9999-12-31') AS valid_to
       ),
       v.valid_to IS NULL AS is_current
FROM company_versions v
