-- uses: stg_company_information
WITH loads AS (
    SELECT DISTINCT ON (symbol, source_load_timestamp) *,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (
               company_info_id, source_load_timestamp, processed_at, current_price, market_cap, beta,
               last_dividend, change_value, change_percentage, volume, average_volume, price_range
           ))))::VARCHAR AS tracked
    FROM stg_company_information
    ORDER BY company_info_id
),
changes AS (
    SELECT * EXCLUDE (tracked)
    FROM loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY symbol ORDER BY source_load_timestamp)
)
SELECT md5(company_info_id || '|' || source_load_timestamp::VARCHAR) AS scd_id, *,
       source_load_timestamp AS valid_from,
       lead(source_load_timestamp) OVER (PARTITION BY symbol ORDER BY source_load_timestamp) AS valid_to,
       source_load_timestamp = min(source_load_timestamp) OVER (PARTITION BY symbol) AS is_first_version
FROM changes
