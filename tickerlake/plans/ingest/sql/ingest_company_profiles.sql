-- uses: triaged_payloads
WITH records AS (
    SELECT symbol, payload_id, load_timestamp, unnest(items) AS record, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(doc, '$[*]') AS items
          FROM triaged_payloads WHERE endpoint = 'profile' AND status = 'ok')
),
winners AS (
    SELECT DISTINCT ON (symbol) * FROM records WHERE json_type(record) = 'OBJECT'
    ORDER BY load_timestamp DESC, payload_id DESC, position DESC
),
texts AS (
    SELECT symbol, load_timestamp,
           try_cast(regexp_extract(record ->> 'ipoDate', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP) AS ipo_date,
           record ->> 'companyName' AS company_name, record ->> 'range' AS price_range,
           record ->> 'currency' AS currency, record ->> 'cik' AS cik, record ->> 'isin' AS isin,
           record ->> 'cusip' AS cusip, record ->> 'exchangeFullName' AS exchange_full_name,
           record ->> 'exchange' AS exchange_code, record ->> 'industry' AS industry, record ->> 'sector' AS sector,
           record ->> 'ceo' AS ceo, record ->> 'website' AS website, record ->> 'description' AS description,
           record ->> 'country' AS country, record ->> 'phone' AS phone, record ->> 'address' AS address,
           record ->> 'city' AS city, record ->> 'state' AS state, record ->> 'zip' AS zip,
           record ->> 'image' AS image
    FROM winners
),
doubles AS (
    SELECT symbol, if(isfinite(try_cast(COLUMNS(* EXCLUDE symbol) AS DOUBLE)), COLUMNS(* EXCLUDE symbol)::DOUBLE, NULL)
    FROM (SELECT symbol,
                 record ->> 'price' AS price, record ->> 'beta' AS beta, record ->> 'lastDividend' AS last_dividend,
                 record ->> 'change' AS change_value, record ->> 'changePercentage' AS change_percentage
          FROM winners)
),
decimals AS (
    SELECT symbol, try_cast(nullif(COLUMNS(* EXCLUDE symbol), '-') AS DECIMAL(38, 12))
    FROM (SELECT symbol,
                 record ->> 'marketCap' AS market_cap, record ->> 'volume' AS volume,
                 record ->> 'averageVolume' AS average_volume, record ->> 'fullTimeEmployees' AS full_time_employees
          FROM winners)
),
whole_numbers AS (
    SELECT symbol, try_cast(if(abs(COLUMNS(* EXCLUDE symbol) % 2) = 0.5,
                               trunc(COLUMNS(* EXCLUDE symbol)), round(COLUMNS(* EXCLUDE symbol))) AS BIGINT)
    FROM decimals
),
flags AS (
    SELECT symbol, CASE COLUMNS(* EXCLUDE symbol)::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END
    FROM (SELECT symbol,
                 record -> 'defaultImage' AS default_image, record -> 'isEtf' AS is_etf,
                 record -> 'isActivelyTrading' AS is_actively_trading, record -> 'isAdr' AS is_adr,
                 record -> 'isFund' AS is_fund
          FROM winners)
)
(SELECT DISTINCT ON (symbol) * FROM raw_company ANTI JOIN winners USING (symbol) ORDER BY load_timestamp DESC)
UNION ALL BY NAME
SELECT * FROM texts JOIN doubles USING (symbol) JOIN whole_numbers USING (symbol) JOIN flags USING (symbol)
