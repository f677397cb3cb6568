-- uses: winning_reports
-- One row per field of a report, under its column's name, with its value rounded half to even.
SELECT * EXCLUDE (record, x),
       nullif(nullif(record ->> 'reportedCurrency', 'None'), 'nan') AS reported_currency,
       CASE field
           WHEN 'costofGoodsAndServicesSold' THEN 'cost_of_goods_and_services_sold'
           WHEN 'proceedsFromSalesOfTreasuryStock' THEN 'proceeds_from_sale_of_treasury_stock'
           WHEN 'proceedsFromIssuanceOfLongTermDebtAndCapitalSecurities' THEN 'proceeds_from_issuance_of_long_term'
           ELSE lower(regexp_replace(field, '([A-Z]+)', '_\1', 'g'))
       END AS column_name,
       try_cast(if(abs(x % 2) = 0.5, trunc(x), round(x)) AS BIGINT) AS whole_number
FROM (
    SELECT *, try_cast(nullif(record ->> field, '-') AS DECIMAL(38, 12)) AS x
    FROM (SELECT *, unnest(json_keys(record)) AS field FROM winning_reports)
)
